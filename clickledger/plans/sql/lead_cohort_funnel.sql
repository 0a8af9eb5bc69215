-- uses: fact_leads
SELECT strftime(first_contact_date, '%Y-%m') AS contact_month, acquisition_channel,
       count(DISTINCT mql_id) AS total_leads, count(DISTINCT mql_id) FILTER (is_closed) AS closed_leads,
       count(DISTINCT mql_id) FILTER (days_to_close <= 30) AS closed_30d,
       count(DISTINCT mql_id) FILTER (days_to_close <= 60) AS closed_60d,
       count(DISTINCT mql_id) FILTER (days_to_close <= 90) AS closed_90d, closed_leads / total_leads AS close_rate
FROM fact_leads
WHERE first_contact_date IS NOT NULL
GROUP BY contact_month, acquisition_channel
