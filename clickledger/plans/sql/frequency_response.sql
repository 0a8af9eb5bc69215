WITH viewers AS (
    SELECT campaign, count(*) AS shown, bool_or(click = 1) AS clicked,
           bool_or(click = 1 AND conversion = 1) AS converted, sum(ifnull(cost, 0)) AS spend
    FROM ad_events WHERE uid IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY campaign, uid
)
SELECT CAST(campaign AS VARCHAR) AS campaign_id,
       list_max([band FOR band IN [1, 2, 4, 8, 16, 32] IF band <= shown]) AS frequency_from,
       count(*) AS user_count, CAST(sum(shown) AS BIGINT) AS exposures, count(*) FILTER (clicked) AS clicking_users,
       count(*) FILTER (converted) AS converting_users, sum(spend) AS total_spend,
       converting_users / user_count AS conversion_rate
FROM viewers
GROUP BY campaign_id, frequency_from
