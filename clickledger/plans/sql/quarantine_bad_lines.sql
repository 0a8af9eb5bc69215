-- uses: delivered_cells
SELECT file_path, line_no, table_name, if(has_surplus, 'surplus_fields', 'bad_value') AS reason,
       if(has_surplus, NULL, arg_min(column_name, column_no)) AS column_name, line
FROM delivered_cells
WHERE has_surplus OR NOT fits
GROUP BY file_path, line_no, table_name, has_surplus, line
