SELECT order_id, order_item_id AS item_seq, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
       ifnull(price, 0) AS item_price_brl, ifnull(freight_value, 0) AS freight_brl,
       CAST(item_price_brl AS DECIMAL(19, 2)) + freight_brl AS item_total_brl
FROM order_items
WHERE order_id IS NOT NULL
