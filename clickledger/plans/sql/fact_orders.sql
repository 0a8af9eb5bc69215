-- uses: stage_orders
SELECT o.* RENAME (purchase_date AS date_id),
       (SELECT ifnull(sum(payment_value), 0) FROM order_payments WHERE order_id = o.order_id) AS total_revenue_brl,
       (SELECT count(*) FROM order_items WHERE order_id = o.order_id) AS item_count,
       (SELECT ifnull(sum(price), 0) FROM order_items WHERE order_id = o.order_id) AS items_value_brl,
       (SELECT ifnull(sum(freight_value), 0) FROM order_items WHERE order_id = o.order_id) AS freight_total_brl,
       order_status IS NOT DISTINCT FROM 'delivered' AS is_delivered
FROM stage_orders AS o
