-- uses: delivered_lines, delivered_headers
SELECT file_path, line_no, line, table_name, names, len(fields) > len(names) AS has_surplus,
       [if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan',
                     '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
        FOR field IN fields] AS texts
FROM delivered_lines JOIN delivered_headers USING (file_path, table_name)
WHERE NOT is_header AND line <> ''
