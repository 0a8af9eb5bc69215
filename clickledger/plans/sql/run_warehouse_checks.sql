-- uses: build_warehouse
WITH checked(table_name, column_name, must_be_unique, cells) AS (
    SELECT 'dim_date', 'date_id', true, list(CAST(date_id AS VARCHAR)) FROM dim_date
    UNION ALL SELECT 'dim_channel', 'channel_id', true, list(channel_id) FROM dim_channel
    UNION ALL SELECT 'dim_channel', 'channel_key', true, list(channel_key) FROM dim_channel
    UNION ALL SELECT 'fact_touchpoints', 'touchpoint_id', true, list(touchpoint_id) FROM fact_touchpoints
    UNION ALL SELECT 'fact_touchpoints', 'user_id', false, list(user_id) FROM fact_touchpoints
    UNION ALL SELECT 'fact_touchpoints', 'click_cost', false, list(CAST(click_cost AS VARCHAR)) FROM fact_touchpoints
    UNION ALL SELECT 'fact_conversions', 'conversion_id', true, list(conversion_id) FROM fact_conversions
    UNION ALL SELECT 'fact_orders', 'order_id', true, list(order_id) FROM fact_orders
    UNION ALL SELECT 'fact_leads', 'mql_id', true, list(mql_id) FROM fact_leads
    UNION ALL SELECT 'attribution_last_click', 'attribution_model', false, list(attribution_model)
              FROM attribution_last_click
    UNION ALL SELECT 'attribution_last_click', 'campaign_id', true, list(campaign_id) FROM attribution_last_click
    UNION ALL SELECT 'attribution_first_click', 'campaign_id', true, list(campaign_id) FROM attribution_first_click
    UNION ALL SELECT 'attribution_linear', 'campaign_id', true, list(campaign_id) FROM attribution_linear
    UNION ALL SELECT 'attribution_time_decay', 'campaign_id', true, list(campaign_id) FROM attribution_time_decay
    UNION ALL SELECT 'attribution_position_based', 'campaign_id', true, list(campaign_id)
              FROM attribution_position_based
    UNION ALL SELECT 'campaign_cpa', 'campaign_id', true, list(campaign_id) FROM campaign_cpa
    UNION ALL SELECT 'channel_funnel', 'acquisition_channel', true, list(acquisition_channel) FROM channel_funnel
    UNION ALL SELECT 'channel_value', 'acquisition_channel', true, list(acquisition_channel) FROM channel_value
), verdicts AS (
    SELECT table_name, column_name, 'not_null' AS check_name, ifnull(len(cells) - list_count(cells), 0) AS failures
    FROM checked
    UNION ALL
    SELECT table_name, column_name, 'unique', ifnull(len([n FOR n IN map_values(list_histogram(cells)) IF n > 1]), 0)
    FROM checked WHERE must_be_unique
)
SELECT *, failures = 0 AS passed FROM verdicts
