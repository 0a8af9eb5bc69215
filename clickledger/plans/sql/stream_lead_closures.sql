-- uses: fact_leads
SELECT mql_id, acquisition_channel, first_contact_date, seller_id, won_date, days_to_close,
       declared_monthly_revenue_brl
FROM fact_leads
WHERE days_to_close BETWEEN 0 AND 90
