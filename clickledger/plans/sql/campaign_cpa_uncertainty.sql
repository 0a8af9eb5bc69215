-- uses: clicks
WITH users AS (
    SELECT campaign_id, sum(cost) AS spend, ifnull(sum(1 / nullif(n, 0)) FILTER (conversion = 1 AND n > 0), 0) AS won,
           sum(spend) OVER (PARTITION BY campaign_id) AS all_spend, sum(won) OVER (PARTITION BY campaign_id) AS all_won
    FROM clicks GROUP BY campaign_id, uid
), estimates AS (
    SELECT campaign_id, count(*) FILTER (won > 0) AS credited_users, all_spend / nullif(all_won, 0) AS cpa,
           sqrt(sum(pow(spend / nullif(all_spend, 0) - won / nullif(all_won, 0), 2))) AS error
    FROM users GROUP BY campaign_id, all_spend, all_won
)
SELECT * EXCLUDE (error), if(cpa > 0 AND credited_users > 1, cpa / exp(1.96 * error), NULL) AS cpa_low,
       if(cpa > 0 AND credited_users > 1, cpa * exp(1.96 * error), NULL) AS cpa_high
FROM estimates
