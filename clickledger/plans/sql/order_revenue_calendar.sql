-- uses: dim_date, fact_orders
SELECT date_id, year_month, is_weekend, count(order_id) AS order_count,
       count(*) FILTER (is_delivered) AS delivered_count,
       ifnull(sum(total_revenue_brl) FILTER (is_delivered), 0) AS delivered_revenue_brl,
       delivered_revenue_brl / nullif(delivered_count, 0) AS avg_order_value_brl,
       sum(delivered_revenue_brl) OVER (PARTITION BY year_month ORDER BY date_id) AS month_to_date_brl
FROM dim_date LEFT JOIN fact_orders USING (date_id)
GROUP BY date_id, year_month, is_weekend
