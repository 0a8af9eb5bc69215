-- uses: fact_leads
SELECT CASE grouping(acquisition_channel, business_segment)
           WHEN 0 THEN 'channel_segment' WHEN 1 THEN 'channel' WHEN 2 THEN 'segment' ELSE 'total' END AS group_level,
       acquisition_channel, business_segment, count(*) AS closed_deals, count(DISTINCT seller_id) AS sellers,
       ifnull(sum(declared_monthly_revenue_brl), 0) AS declared_revenue_brl, avg(days_to_close) AS avg_days_to_close
FROM fact_leads
WHERE is_closed
GROUP BY CUBE (acquisition_channel, business_segment)
