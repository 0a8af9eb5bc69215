-- uses: fact_orders
SELECT order_id, customer_id, order_status, purchased_at,
       greatest(purchased_at, approved_at, shipped_at, delivered_at) AS changed_at, is_delivered,
       total_revenue_brl, item_count, items_value_brl, freight_total_brl
FROM fact_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, order_status DESC NULLS LAST,
                           customer_id DESC NULLS LAST, purchased_at DESC NULLS LAST) = 1
