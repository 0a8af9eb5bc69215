-- uses: clicks
SELECT *, sum(spend) OVER week AS spend_7d, sum(linear_conversions) OVER week AS conversions_7d,
       spend_7d / nullif(conversions_7d, 0) AS cpa_7d,
       sum(spend) OVER (PARTITION BY campaign_id ORDER BY day_index) AS spend_to_date
FROM (SELECT campaign_id, CAST(floor(t / 86400) AS BIGINT) AS day_index, count(*) AS click_count, sum(cost) AS spend,
             ifnull(sum(1 / nullif(n, 0)) FILTER (conversion = 1 AND n > 0), 0) AS linear_conversions
      FROM clicks GROUP BY campaign_id, day_index)
WINDOW week AS (PARTITION BY campaign_id ORDER BY day_index RANGE 6 PRECEDING)
