-- uses: journey_clicks
WITH weighed AS (
    SELECT *, pow(0.5, (max(t) OVER (PARTITION BY uid, conversion_id) - t) / 604800) AS w FROM journey_clicks
)
SELECT campaign_id, sum(share) AS attributed_conversions, sum(cost) AS total_spend,
       total_spend / nullif(attributed_conversions, 0) AS cpa
FROM (SELECT *, w / sum(w) OVER (PARTITION BY uid, conversion_id) AS share FROM weighed)
GROUP BY campaign_id
