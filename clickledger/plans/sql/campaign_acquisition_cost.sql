-- uses: clicks, journeys
WITH numbered AS (
    SELECT closer, row_number() OVER (PARTITION BY uid ORDER BY last_t, conversion_id) AS journey_no FROM journeys
)
SELECT campaign_id, count(*) FILTER (journey_no = 1) AS new_customers,
       count(*) FILTER (journey_no > 1) AS repeat_conversions, total_spend,
       total_spend / nullif(new_customers, 0) AS cac
FROM (SELECT campaign_id, sum(cost) AS total_spend FROM clicks GROUP BY campaign_id)
LEFT JOIN numbered ON closer IS NOT DISTINCT FROM campaign_id
GROUP BY campaign_id, total_spend
