-- uses: fact_leads
SELECT seller_id, acquisition_channel, won_date
FROM fact_leads
WHERE seller_id IS NOT NULL AND won_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY won_date, acquisition_channel NULLS LAST) = 1
