-- uses: journey_clicks
WITH aged AS (
    SELECT *, max(converted_at) OVER (PARTITION BY uid, conversion_id) - t AS age FROM journey_clicks
), eligible AS (
    SELECT lookback_days, campaign_id, count(*) OVER journey AS peers,
           row_number() OVER (journey ORDER BY t, campaign NULLS LAST) AS from_start,
           row_number() OVER (journey ORDER BY t DESC, campaign NULLS LAST) AS from_end
    FROM (SELECT *, unnest([1, 7, 30]) AS lookback_days FROM aged)
    WHERE age BETWEEN 0 AND lookback_days * 86400
    WINDOW journey AS (PARTITION BY lookback_days, uid, conversion_id)
)
SELECT lookback_days, campaign_id, count(*) AS eligible_clicks, sum(1 / peers) AS linear_conversions,
       count(*) FILTER (from_start = 1) AS first_click_conversions,
       count(*) FILTER (from_end = 1) AS last_click_conversions
FROM eligible
GROUP BY lookback_days, campaign_id
