-- uses: delivered_records
WITH numbers AS (
    SELECT table_name, column_name, line_no, texts[list_position(names, column_name)] AS text,
           if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(text AS DOUBLE)),
              TRY_CAST(text AS DOUBLE), NULL) AS v
    FROM (VALUES ('ad_events', 'timestamp'), ('closed_leads', 'declared_monthly_revenue'))
        AS asked(table_name, column_name)
    LEFT JOIN (FROM delivered_records WHERE NOT has_surplus) USING (table_name)
)
SELECT table_name, column_name, min(v) AS min_value, max(v) AS max_value, max(v) - min(v) AS value_span,
       if(column_name = 'timestamp', floor((value_span + 180) / 360) / 10, NULL) AS span_hours,
       count(line_no) - count(v) AS null_count
FROM numbers
GROUP BY table_name, column_name
