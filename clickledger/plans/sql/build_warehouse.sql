-- uses: stage_order_payments, stage_order_items, dim_date, fact_touchpoints, fact_conversions, campaign_cpa
-- uses: channel_value, attribution_last_click, attribution_first_click, attribution_linear
-- uses: attribution_time_decay, attribution_position_based
SELECT 'staging' AS layer, 'stage_ad_events' AS table_name, count(*) AS row_count, sum(click_cost) AS spend_total
FROM stage_ad_events
UNION ALL SELECT 'staging', 'stage_qualified_leads', count(*), NULL FROM stage_qualified_leads
UNION ALL SELECT 'staging', 'stage_closed_leads', count(*), NULL FROM stage_closed_leads
UNION ALL SELECT 'staging', 'stage_orders', count(*), NULL FROM stage_orders
UNION ALL SELECT 'staging', 'stage_order_payments', count(*), NULL FROM stage_order_payments
UNION ALL SELECT 'staging', 'stage_order_items', count(*), NULL FROM stage_order_items
UNION ALL SELECT 'dimensions', 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dimensions', 'dim_channel', count(*), NULL FROM dim_channel
UNION ALL SELECT 'facts', 'fact_touchpoints', count(*), sum(click_cost) FROM fact_touchpoints
UNION ALL SELECT 'facts', 'fact_conversions', count(*), sum(total_journey_cost) FROM fact_conversions
UNION ALL SELECT 'facts', 'fact_orders', count(*), NULL FROM fact_orders
UNION ALL SELECT 'facts', 'fact_leads', count(*), NULL FROM fact_leads
UNION ALL SELECT 'marts', 'attribution_last_click', count(*), sum(total_spend) FROM attribution_last_click
UNION ALL SELECT 'marts', 'attribution_first_click', count(*), sum(total_spend) FROM attribution_first_click
UNION ALL SELECT 'marts', 'attribution_linear', count(*), sum(total_spend) FROM attribution_linear
UNION ALL SELECT 'marts', 'attribution_time_decay', count(*), sum(total_spend) FROM attribution_time_decay
UNION ALL SELECT 'marts', 'attribution_position_based', count(*), sum(total_spend) FROM attribution_position_based
UNION ALL SELECT 'marts', 'attribution_comparison', count(*), sum(total_spend) FROM attribution_comparison
UNION ALL SELECT 'marts', 'campaign_cpa', count(*), sum(CAST(total_spend AS DECIMAL(38, 18))) FROM campaign_cpa
UNION ALL SELECT 'marts', 'channel_funnel', count(*), NULL FROM channel_funnel
UNION ALL SELECT 'marts', 'channel_value', count(*), NULL FROM channel_value
