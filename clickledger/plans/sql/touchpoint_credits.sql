-- uses: click_credits
SELECT CAST(uid AS VARCHAR) AS user_id, campaign_id, CAST(conversion_id AS VARCHAR) AS conversion_id,
       t AS click_timestamp_rel, cost AS click_cost, ifnull(p = 1, false) AS is_first_click,
       ifnull(p = n, false) AS is_last_click, linear AS linear_credit, position_based AS position_credit,
       time_decay AS time_decay_credit
FROM click_credits
WHERE NOT renumbered
