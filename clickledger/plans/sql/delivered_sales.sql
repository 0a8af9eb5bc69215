-- uses: stage_orders, stage_order_items
SELECT *
FROM stage_order_items
JOIN (SELECT order_id, min(purchase_date) AS sale_date, min(customer_id) AS customer_id
      FROM stage_orders WHERE order_status = 'delivered' GROUP BY order_id) USING (order_id)
