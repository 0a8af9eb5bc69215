-- uses: clicks
WITH counted AS (
    SELECT campaign_id, count(*) AS clicks, sum(cost) AS spend, count(DISTINCT uid) AS reached,
           count(DISTINCT uid) FILTER (conversion = 1) AS converted,
           count(DISTINCT uid) FILTER (conversion = 1 AND p = n) AS closed,
           count(DISTINCT uid) FILTER (conversion = 1 AND p = 1) AS opened,
           ifnull(avg(cost) FILTER (conversion = 1), 0) AS mean_cost
    FROM clicks GROUP BY campaign_id
)
SELECT campaign_id, clicks AS total_impressions, reached AS unique_users_reached, converted AS converting_users,
       closed AS last_click_conversions, opened AS first_click_conversions, round(spend, 2) AS total_spend,
       CAST(round(CAST(spend / nullif(closed, 0) AS DECIMAL(38, 11)), 2) AS DOUBLE) AS cpa_last_click,
       CAST(round(CAST(spend / nullif(opened, 0) AS DECIMAL(38, 11)), 2) AS DOUBLE) AS cpa_first_click,
       (2000000 * converted + reached) // (2 * reached) / 10000 AS conversion_rate_pct,
       CAST(round(CAST(mean_cost AS DECIMAL(38, 12)), 4) AS DOUBLE) AS avg_cpc_converting
FROM counted
