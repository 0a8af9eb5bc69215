-- uses: channel_funnel, fact_leads, fact_orders
WITH purchases AS (
    SELECT acquisition_channel AS channel, order_id, total_revenue_brl AS paid
    FROM fact_leads JOIN fact_orders ON customer_id = seller_id AND is_delivered
)
SELECT acquisition_channel, channel_label, channel_type, closed_deals AS total_leads, closed_deals,
       CAST(100 AS DOUBLE) AS conversion_rate_pct, avg_deal_revenue_brl AS avg_declared_monthly_rev_brl,
       total_deal_revenue_brl AS total_declared_monthly_rev_brl,
       12 * total_deal_revenue_brl AS annual_revenue_potential_brl,
       (SELECT count(DISTINCT order_id) FROM purchases WHERE channel = acquisition_channel) AS orders_generated,
       (SELECT ifnull(sum(paid), 0) FROM purchases WHERE channel = acquisition_channel) AS gmv_brl
FROM channel_funnel
WHERE closed_deals > 0
