-- uses: click_credits
WITH unrounded AS (
    SELECT renumbered, campaign_id, model, sum(cost) AS spend,
           CASE model WHEN 'linear' THEN sum(linear) WHEN 'time_decay' THEN sum(time_decay)
                      WHEN 'position_based' THEN sum(position_based) ELSE count(DISTINCT uid) END AS conversions,
           spend / nullif(conversions, 0) AS unit_cost
    FROM (SELECT *, unnest(['last_click', 'first_click', 'linear', 'time_decay', 'position_based']) AS model
          FROM click_credits)
    WHERE CASE model WHEN 'last_click' THEN p = n WHEN 'first_click' THEN p = 1 ELSE n > 0 END
    GROUP BY renumbered, campaign_id, model
)
SELECT renumbered, campaign_id, model AS attribution_model,
       CAST(round(CAST(conversions AS DECIMAL(38, 9)), 2) AS DOUBLE) AS attributed_conversions, spend AS total_spend,
       ifnull(CAST(round(TRY_CAST(unit_cost AS DECIMAL(38, 9)), 2) AS DOUBLE), unit_cost) AS cpa
FROM unrounded
