SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,
       order_purchase_timestamp AS purchased_at, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       order_approved_at AS approved_at, order_delivered_carrier_date AS shipped_at,
       order_delivered_customer_date AS delivered_at,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date
FROM shop_orders
WHERE order_id IS NOT NULL
