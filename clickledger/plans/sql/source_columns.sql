-- The nine sources' columns in order, each with the type that its fields must fit.
SELECT table_name, column_name, data_type, ordinal_position AS column_no
FROM information_schema.columns
WHERE column_name <> 'load_day' AND table_name IN (
    'ad_events', 'qualified_leads', 'closed_leads', 'shop_orders', 'order_items', 'order_payments',
    'shop_customers', 'shop_sellers', 'shop_products')
