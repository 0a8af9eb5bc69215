-- uses: source_columns
-- The lines of the files that a load reads, split into fields.
WITH ranked AS (
    SELECT *, split_part(file_path, '/', 1) AS table_name, if(file_path LIKE '%/%tsv%', chr(9), ',') AS sep,
           line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           list_position([ends_with(file_path, ending) FOR ending IN ['.tsv.gz', '.tsv', '.csv.gz', '.csv']], true)
               AS rank
    FROM landing_lines
    WHERE table_name IN (SELECT table_name FROM source_columns) AND (table_name = 'ad_events' OR file_path LIKE '%.csv')
    QUALIFY rank = min(rank) OVER (PARTITION BY table_name)
)
SELECT *, [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line || sep, '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep, 1)] AS fields
FROM ranked
