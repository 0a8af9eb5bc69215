SELECT mql_id, seller_id, CAST(won_date AS DATE) AS won_date,
       lower(trim(COLUMNS('^(business|lead)_'), ' ')),
       TRY_CAST(round_even(declared_product_catalog_size, 0) AS INTEGER) AS declared_catalog_size,
       ifnull(declared_monthly_revenue, 0) AS declared_monthly_revenue_brl
FROM closed_leads
WHERE mql_id IS NOT NULL
