SELECT CAST(uid AS VARCHAR) AS user_id, "timestamp" AS click_timestamp_rel,
       CAST(campaign AS VARCHAR) AS campaign_id, click AS is_click,
       ifnull(conversion, 0) AS is_conversion_journey, ifnull(attribution, 0) AS platform_attribution,
       if(conversion_id <> -1, CAST(conversion_id AS VARCHAR), NULL) AS conversion_id,
       if(conversion_timestamp <> -1, conversion_timestamp, NULL) AS conversion_timestamp_rel,
       if(click_pos <> -1, click_pos, NULL) AS click_position,
       if(click_nb <> -1, click_nb, NULL) AS total_clicks_in_journey,
       ifnull(cost, 0) AS click_cost, cpo AS cost_per_order,
       if(time_since_last_click <> -1, time_since_last_click, NULL) AS seconds_since_last_click,
       CAST(COLUMNS('^cat([1-9])$') AS VARCHAR) AS 'category_\1'
FROM ad_events
WHERE uid IS NOT NULL AND "timestamp" IS NOT NULL
