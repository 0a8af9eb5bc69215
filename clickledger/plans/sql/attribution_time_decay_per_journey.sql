-- uses: click_credits
WITH weighed AS (
    SELECT * REPLACE (pow(2, doublings - greatest(0, max(doublings) OVER (PARTITION BY uid, conversion_id))) AS w)
    FROM click_credits WHERE n > 0 AND NOT renumbered
), unrounded AS (
    SELECT campaign_id, sum(share) AS conversions, sum(cost) AS spend, spend / nullif(conversions, 0) AS unit_cost
    FROM (SELECT campaign_id, cost, w / nullif(sum(w) OVER (PARTITION BY uid, conversion_id), 0) AS share FROM weighed)
    GROUP BY campaign_id
)
SELECT campaign_id, 'time_decay' AS attribution_model,
       CAST(round(CAST(conversions AS DECIMAL(38, 9)), 2) AS DOUBLE) AS attributed_conversions, spend AS total_spend,
       ifnull(CAST(round(TRY_CAST(unit_cost AS DECIMAL(38, 9)), 2) AS DOUBLE), unit_cost) AS cpa
FROM unrounded
