-- uses: delivered_headers, source_columns
WITH files AS (
    SELECT *, (SELECT list(column_name) FROM source_columns WHERE table_name = 'ad_events') AS expected
    FROM delivered_headers WHERE table_name = 'ad_events'
)
SELECT file_path, column_name,
       CASE WHEN column_name NOT IN expected THEN 'EXTRA' WHEN column_name IN as_delivered THEN 'OK'
            ELSE 'MISSING' END AS status,
       list_has_all(as_delivered, expected) AS file_ok
FROM (SELECT *, unnest(list_distinct(expected || as_delivered)) AS column_name FROM files)
