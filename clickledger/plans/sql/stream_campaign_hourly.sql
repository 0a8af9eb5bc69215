-- uses: stage_ad_events
SELECT campaign_id, CAST(floor(click_timestamp_rel / 3600) AS BIGINT) * 3600 AS hour_start, count(*) AS event_count,
       count(*) FILTER (is_click = 1) AS click_count,
       count(*) FILTER (is_click = 1 AND is_conversion_journey = 1) AS converting_clicks,
       sum(click_cost) AS total_cost, ifnull(sum(click_cost) FILTER (is_click = 1), 0) AS click_spend
FROM stage_ad_events
GROUP BY ALL
