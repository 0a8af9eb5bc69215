-- uses: fact_leads, dim_channel
WITH counted AS (
    SELECT acquisition_channel, count(*) AS leads, count(*) FILTER (is_closed) AS deals,
           ifnull(avg(days_to_close), 0) AS mean_days, ifnull(sum(declared_monthly_revenue_brl), 0) AS revenue
    FROM fact_leads GROUP BY acquisition_channel
)
SELECT acquisition_channel, channel_id, channel_label, channel_type, leads AS total_leads, deals AS closed_deals,
       leads - deals AS open_leads, (20000 * deals + leads) // (2 * leads) / 100 AS conversion_rate_pct,
       CAST(round(CAST(mean_days AS DECIMAL(38, 9)), 1) AS DOUBLE) AS avg_days_to_close,
       sign(revenue) * ((CAST(200 * abs(revenue) AS HUGEINT) + deals) // greatest(2 * deals, 1)) / 100
           AS avg_deal_revenue_brl,
       revenue AS total_deal_revenue_brl
FROM counted LEFT JOIN dim_channel ON channel_key = acquisition_channel
