-- uses: attribution_comparison
SELECT * REPLACE (CAST(attributed_conversions AS BIGINT) AS attributed_conversions)
FROM attribution_comparison
WHERE attribution_model = 'first_click'
