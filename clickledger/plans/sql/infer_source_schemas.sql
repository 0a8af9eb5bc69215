-- uses: delivered_headers, delivered_records
WITH cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(texts) AS text FROM delivered_records WHERE NOT has_surplus
    UNION ALL SELECT table_name, unnest(names), NULL FROM delivered_headers
), counted AS (
    SELECT table_name, column_name, count(text) AS value_count,
           count(TRY_CAST(text AS BIGINT)) FILTER (regexp_full_match(text, '[+-]?\d+')) AS integers,
           count(*) FILTER (regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numbers
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
       CASE value_count WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
            ELSE 'string' END AS inferred_type,
       value_count, value_count - numbers AS non_numeric_count
FROM counted
