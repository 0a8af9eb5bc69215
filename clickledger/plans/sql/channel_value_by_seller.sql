-- uses: channel_funnel, fact_leads, delivered_sales
SELECT acquisition_channel, total_leads, closed_deals, conversion_rate_pct,
       12 * total_deal_revenue_brl AS annual_revenue_potential_brl, count(DISTINCT order_id) AS orders_generated,
       ifnull(sum(item_total_brl), 0) AS gmv_brl
FROM channel_funnel
LEFT JOIN (SELECT DISTINCT acquisition_channel AS channel, seller_id FROM fact_leads)
    ON channel IS NOT DISTINCT FROM acquisition_channel
LEFT JOIN delivered_sales USING (seller_id)
GROUP BY ALL
