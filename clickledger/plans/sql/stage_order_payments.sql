SELECT order_id, payment_sequential AS payment_seq, lower(trim(payment_type, ' ')) AS payment_type,
       payment_installments AS installments, ifnull(payment_value, 0) AS payment_value_brl
FROM order_payments
WHERE order_id IS NOT NULL
