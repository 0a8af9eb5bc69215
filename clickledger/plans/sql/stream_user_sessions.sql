-- uses: stage_ad_events
WITH paused AS (
    SELECT *, click_timestamp_rel AS t, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause FROM stage_ad_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY t) AS session_no FROM paused
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS event_count,
       count(*) FILTER (is_click = 1) AS click_count, sum(click_cost) AS total_cost,
       count(*) FILTER (is_click = 1 AND is_conversion_journey = 1) > 0 AS has_converting_click
FROM numbered
GROUP BY user_id, session_no
