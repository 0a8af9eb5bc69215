-- uses: delivered_lines
SELECT file_path, table_name, [lower(field) FOR field IN fields] AS as_delivered,
       [replace(lower(regexp_replace(field, '^[\pZ\s]+|[\pZ\s]+$', '', 'g')), ' ', '_') FOR field IN fields] AS names
FROM delivered_lines
WHERE is_header
