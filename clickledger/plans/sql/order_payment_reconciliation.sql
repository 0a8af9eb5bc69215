-- uses: fact_orders
SELECT DISTINCT order_id, total_revenue_brl AS paid_brl, items_value_brl + freight_total_brl AS billed_brl,
       paid_brl - billed_brl AS difference_brl,
       CASE WHEN was_paid IS NULL THEN 'no_payment' WHEN item_count = 0 THEN 'no_items'
            WHEN difference_brl > 0 THEN 'overpaid' WHEN difference_brl < 0 THEN 'underpaid' END AS finding
FROM fact_orders LEFT JOIN (SELECT DISTINCT order_id, true AS was_paid FROM order_payments) USING (order_id)
WHERE finding IS NOT NULL
