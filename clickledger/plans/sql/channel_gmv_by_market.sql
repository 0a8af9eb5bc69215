-- uses: won_sellers, delivered_sales
SELECT acquisition_channel, state AS customer_state, category AS product_category, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, sum(item_total_brl) AS gmv_brl
FROM (SELECT *,
             (SELECT min(upper(trim(customer_state, ' '))) FROM shop_customers
              WHERE customer_id = sale.customer_id) AS state,
             (SELECT min(lower(trim(product_category_name, ' '))) FROM shop_products
              WHERE product_id = sale.product_id) AS category
      FROM delivered_sales AS sale JOIN won_sellers USING (seller_id))
GROUP BY ALL
