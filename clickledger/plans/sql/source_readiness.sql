-- uses: delivered_headers, check_columns
WITH verdicts(check_name, passed) AS (
    SELECT source || '_present', source IN (SELECT table_name FROM delivered_headers)
    FROM unnest(['ad_events', 'qualified_leads', 'closed_leads', 'shop_orders', 'order_items', 'order_payments'])
        AS needed(source)
    UNION ALL SELECT 'ad_events_columns', bool_and(file_ok) FROM check_columns
    UNION ALL SELECT 'origin_column', bool_and('origin' IN as_delivered)
              FROM delivered_headers WHERE table_name = 'qualified_leads'
    UNION ALL SELECT 'mql_id_columns', bool_and('mql_id' IN as_delivered)
              FROM delivered_headers WHERE table_name IN ('qualified_leads', 'closed_leads')
              HAVING count(DISTINCT table_name) = 2
)
SELECT *, bool_and(passed) OVER () AS all_passed FROM verdicts WHERE passed IS NOT NULL
