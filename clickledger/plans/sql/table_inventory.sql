-- uses: delivered_headers, delivered_records
SELECT source AS table_name, if(width IS NULL, 'MISSING', 'OK') AS status,
       if(width IS NULL, NULL, (SELECT count(*) FROM delivered_records WHERE table_name = source)) AS row_count,
       CAST(width AS INTEGER) AS column_count
FROM unnest(['qualified_leads', 'closed_leads', 'shop_orders', 'order_items', 'order_payments', 'shop_customers',
             'shop_sellers']) AS expected(source)
LEFT JOIN (SELECT table_name AS source, list_unique(flatten(list(names))) AS width FROM delivered_headers GROUP BY ALL)
    USING (source)
