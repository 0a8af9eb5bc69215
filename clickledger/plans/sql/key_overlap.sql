WITH counted(key_column, left_table, right_table, left_rows, left_keys, shared_keys) AS (
    SELECT 'mql_id', 'qualified_leads', 'closed_leads', count(*), count(DISTINCT mql_id),
           count(DISTINCT mql_id) FILTER (mql_id IN (SELECT mql_id FROM closed_leads))
    FROM qualified_leads
    UNION ALL
    SELECT 'seller_id', 'closed_leads', 'shop_sellers', count(*), count(DISTINCT seller_id),
           count(DISTINCT seller_id) FILTER (seller_id IN (SELECT seller_id FROM shop_sellers))
    FROM closed_leads
)
SELECT *, (2000 * shared_keys + left_rows) // nullif(2 * left_rows, 0) / 10 AS pct_of_rows,
       CAST((200 * shared_keys + left_keys) // nullif(2 * left_keys, 0) AS DOUBLE) AS pct_of_keys
FROM counted
