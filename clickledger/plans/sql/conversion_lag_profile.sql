-- uses: journeys
SELECT opener AS campaign_id, count(*) AS journeys, count(*) FILTER (wait <= 86400) AS within_day,
       avg(wait) AS mean_lag_seconds, quantile_cont(wait, 0.5) AS median_lag_seconds,
       quantile_cont(wait, 0.9) AS p90_lag_seconds
FROM (SELECT opener, CAST(converted_at - first_t AS DOUBLE) AS wait FROM journeys)
WHERE wait >= 0
GROUP BY opener
