-- uses: accepted_records, quarantine_bad_lines
SELECT source AS table_name,
       if(source IN (SELECT table_name FROM delivered_headers), 'loaded', 'skipped') AS status,
       (SELECT count(*) FROM delivered_headers WHERE table_name = source) AS file_count,
       (SELECT count(*) FROM accepted_records WHERE table_name = source) AS row_count,
       (SELECT count(*) FROM quarantine_bad_lines WHERE table_name = source) AS rejected_count,
       (SELECT CAST(ifnull(sum(len(v) - list_count(v)), 0) AS BIGINT) FROM accepted_records
        WHERE table_name = source) AS null_cells
FROM (SELECT DISTINCT table_name AS source FROM source_columns)
