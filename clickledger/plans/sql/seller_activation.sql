-- uses: won_sellers, delivered_sales
SELECT acquisition_channel, count(*) AS won_sellers, count(wait) AS active_sellers,
       count(*) FILTER (wait <= 90) AS active_90d, median(CAST(wait AS DOUBLE)) AS median_days_to_sale
FROM (SELECT acquisition_channel,
             (SELECT min(sale_date) FROM delivered_sales WHERE seller_id = s.seller_id AND sale_date >= won_date)
                 - won_date AS wait
      FROM won_sellers AS s)
GROUP BY acquisition_channel
