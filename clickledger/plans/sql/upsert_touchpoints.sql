SELECT CAST(uid AS VARCHAR) AS user_id, "timestamp" AS click_timestamp_rel, CAST(campaign AS VARCHAR) AS campaign_id,
       md5(concat_ws('-', uid, "timestamp", ifnull(campaign_id, '_dbt_utils_surrogate_key_null_'))) AS touchpoint_id,
       ifnull(cost, 0) AS click_cost, ifnull(conversion, 0) AS is_conversion_journey,
       min(load_day) OVER versions AS first_load_day, max(load_day) OVER versions AS last_load_day
FROM ad_events
WHERE click = 1 AND uid IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW versions AS (PARTITION BY uid, "timestamp", campaign)
QUALIFY row_number() OVER (versions ORDER BY load_day DESC, click_cost DESC, is_conversion_journey DESC) = 1
