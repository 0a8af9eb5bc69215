-- uses: delivered_headers, delivered_records
WITH days AS (
    SELECT column_name, line_no, texts[list_position(names, column_name)] AS text,
           if(regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
              CAST(try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE), NULL) AS day
    FROM (SELECT DISTINCT table_name, unnest(names) AS column_name
          FROM delivered_headers WHERE table_name = 'shop_orders')
    LEFT JOIN (FROM delivered_records WHERE NOT has_surplus) USING (table_name)
    WHERE regexp_matches(column_name, 'date|timestamp')
)
SELECT column_name, min(day) AS earliest_date, max(day) AS latest_date, count(line_no) - count(day) AS null_count
FROM days
GROUP BY column_name
