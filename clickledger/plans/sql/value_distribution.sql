WITH counted(column_name, column_value, row_count) AS (
    SELECT 'origin', lower(regexp_replace(origin, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')),
           count(*)
    FROM qualified_leads WHERE origin IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'order_status', order_status, count(*) FROM shop_orders WHERE order_status IS NOT NULL GROUP BY ALL
)
SELECT *, (2000 * row_count + sum(row_count) OVER whole) // (2 * sum(row_count) OVER whole) / 10 AS share_pct
FROM counted
WINDOW whole AS (PARTITION BY column_name)
