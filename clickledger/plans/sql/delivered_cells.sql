-- uses: delivered_records, source_columns
-- Each record once per column of its source, with whether the field fits the column's type.
SELECT file_path, line_no, line, table_name, has_surplus, column_name, column_no,
       texts[list_position(names, column_name)] AS text,
       text IS NULL OR CASE
           WHEN data_type = 'VARCHAR' THEN true
           WHEN data_type IN ('INTEGER', 'BIGINT') THEN regexp_full_match(text, '[+-]?\d+')
               AND if(data_type = 'INTEGER', TRY_CAST(text AS INTEGER), TRY_CAST(text AS BIGINT)) IS NOT NULL
           WHEN data_type IN ('DATE', 'TIMESTAMP') THEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
               AND try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
           ELSE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND ifnull(
               abs(TRY_CAST(text AS DOUBLE))
                   < CASE data_type WHEN 'DECIMAL(28,18)' THEN 1e10 WHEN 'DECIMAL(18,2)' THEN 1e16 ELSE 'inf' END,
               false)
       END AS fits
FROM delivered_records JOIN source_columns USING (table_name)
