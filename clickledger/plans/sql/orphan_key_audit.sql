WITH links(child_table, key_column, parent_table) AS (
    VALUES ('closed_leads', 'mql_id', 'qualified_leads'), ('closed_leads', 'seller_id', 'shop_sellers'),
           ('order_items', 'seller_id', 'shop_sellers'), ('order_items', 'order_id', 'shop_orders'),
           ('order_items', 'product_id', 'shop_products'), ('order_payments', 'order_id', 'shop_orders'),
           ('shop_orders', 'customer_id', 'shop_customers')
), children(child, child_key, id, found) AS (
    SELECT 'closed_leads', 'mql_id', mql_id, mql_id IN (SELECT mql_id FROM qualified_leads) FROM closed_leads
    UNION ALL SELECT 'closed_leads', 'seller_id', seller_id, seller_id IN (SELECT seller_id FROM shop_sellers)
              FROM closed_leads
    UNION ALL SELECT 'order_items', 'seller_id', seller_id, seller_id IN (SELECT seller_id FROM shop_sellers)
              FROM order_items
    UNION ALL SELECT 'order_items', 'order_id', order_id, order_id IN (SELECT order_id FROM shop_orders)
              FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id, product_id IN (SELECT product_id FROM shop_products)
              FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', order_id, order_id IN (SELECT order_id FROM shop_orders)
              FROM order_payments
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM shop_customers)
              FROM shop_orders
)
SELECT child_table, key_column, parent_table, count(child) AS child_rows, count(child) - count(id) AS null_rows,
       count(id) FILTER (found IS NOT true) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NOT true) AS orphan_keys
FROM links LEFT JOIN children ON child = child_table AND child_key = key_column
GROUP BY ALL
