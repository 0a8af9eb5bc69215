-- uses: accepted_records
SELECT v[1] AS mql_id, v[2] AS seller_id, v[3]::TIMESTAMP AS won_date, v[4] AS business_segment, v[5] AS lead_type,
       v[6] AS lead_behaviour_profile, v[7] AS business_type, v[8]::DOUBLE AS declared_product_catalog_size,
       v[9]::DECIMAL(18, 2) AS declared_monthly_revenue
FROM accepted_records
WHERE table_name = 'closed_leads'
