-- uses: clicks
WITH conversions AS (
    SELECT uid, conversion_id, max(nullif(conversion_timestamp, -1)) AS converted_at
    FROM ad_events WHERE conversion = 1 AND conversion_id <> -1 GROUP BY uid, conversion_id
), assigned AS (
    SELECT * FROM (SELECT DISTINCT uid, t, campaign FROM clicks) JOIN conversions USING (uid)
    WHERE converted_at - t BETWEEN 0 AND 604800
    QUALIFY row_number() OVER (PARTITION BY uid, t, campaign ORDER BY converted_at, conversion_id) = 1
)
SELECT CAST(uid AS VARCHAR) AS user_id, t AS click_timestamp_rel, CAST(campaign AS VARCHAR) AS campaign_id,
       CAST(conversion_id AS VARCHAR) AS conversion_id, converted_at - t AS seconds_to_conversion,
       row_number() OVER (PARTITION BY uid, conversion_id ORDER BY t, campaign NULLS LAST) AS touch_number,
       count(*) OVER (PARTITION BY uid, conversion_id) AS touch_count
FROM assigned
