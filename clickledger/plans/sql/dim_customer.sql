-- uses: upsert_order_facts
WITH cleaned AS (
    SELECT * REPLACE (lower(trim(customer_city, ' ')) AS customer_city, upper(trim(customer_state, ' ')) AS customer_state),
           ifnull('person ' || customer_unique_id, 'id ' || customer_id) AS person
    FROM shop_customers WHERE customer_id IS NOT NULL
), winners AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS LAST,
        customer_state NULLS LAST, customer_city NULLS LAST, customer_zip_code_prefix NULLS LAST) = 1
), persons AS (
    SELECT person, count(order_id) AS person_orders, min(purchased_at) AS first_purchase_at,
           max(purchased_at) AS last_purchase_at,
           ifnull(sum(total_revenue_brl) FILTER (is_delivered), 0) AS person_revenue_brl
    FROM winners LEFT JOIN upsert_order_facts USING (customer_id) GROUP BY person
)
SELECT * EXCLUDE (person) FROM winners JOIN persons USING (person)
