WITH flags(flag_name, flag_value, scale) AS (
    SELECT 'click', click, 100 FROM ad_events UNION ALL SELECT 'conversion', conversion, 1000 FROM ad_events
)
SELECT flag_name, flag_value, count(*) AS row_count, rate_pct
FROM flags
JOIN (SELECT flag_name,
             (200 * scale * count(*) FILTER (flag_value = 1) + count(*)) // (2 * count(*)) / scale AS rate_pct
      FROM flags GROUP BY flag_name, scale) USING (flag_name)
WHERE flag_value IS NOT NULL
GROUP BY ALL
