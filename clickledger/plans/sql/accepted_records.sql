-- uses: delivered_cells
-- The records that a load stores, as lists of texts in their source's column order.
SELECT table_name, list(text ORDER BY column_no) AS v
FROM delivered_cells
WHERE NOT has_surplus
GROUP BY table_name, file_path, line_no
HAVING bool_and(fits)
