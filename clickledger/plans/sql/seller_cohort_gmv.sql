-- uses: won_sellers, delivered_sales
WITH cohorts AS (
    SELECT *, strftime(won_date, '%Y-%m') AS won_month,
           count(*) OVER (PARTITION BY acquisition_channel, won_month) AS cohort_sellers
    FROM won_sellers
), months AS (
    SELECT acquisition_channel, won_month, CAST(date_diff('month', won_date, sale_date) AS INTEGER) AS month_offset,
           cohort_sellers, count(DISTINCT seller_id) AS active_sellers, sum(item_total_brl) AS gmv_brl
    FROM cohorts JOIN delivered_sales USING (seller_id) WHERE sale_date >= won_date GROUP BY ALL
)
SELECT *, sum(gmv_brl) OVER (PARTITION BY acquisition_channel, won_month ORDER BY month_offset) AS cumulative_gmv_brl,
       cumulative_gmv_brl / cohort_sellers AS gmv_per_seller_brl
FROM months
