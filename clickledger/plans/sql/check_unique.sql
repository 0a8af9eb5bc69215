-- uses: fact_touchpoints, fact_conversions, fact_orders, fact_leads
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM (SELECT 'fact_touchpoints', 'touchpoint_id', touchpoint_id FROM fact_touchpoints
      UNION ALL SELECT 'fact_conversions', 'conversion_id', conversion_id FROM fact_conversions
      UNION ALL SELECT 'fact_orders', 'order_id', order_id FROM fact_orders
      UNION ALL SELECT 'fact_leads', 'mql_id', mql_id FROM fact_leads) AS keys(table_name, column_name, key_value)
GROUP BY ALL
HAVING occurrences > 1
