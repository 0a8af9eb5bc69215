-- uses: clicks
-- Every converting click's credits, once as delivered and once with zero-based journeys renumbered.
WITH numbered AS (
    SELECT false AS renumbered, * FROM clicks WHERE conversion = 1
    UNION ALL
    SELECT true, * REPLACE (
        if(conversion_id IS NOT NULL AND p >= 0 AND bool_or(p = 0) OVER (PARTITION BY uid, conversion_id),
           CAST(p AS BIGINT) + 1, p) AS p)
    FROM clicks WHERE conversion = 1
), exponents AS (
    SELECT *, if(n > 0, (CAST(p AS DOUBLE) - n) / 7, NULL) AS doublings FROM numbered
), weighed AS (
    -- Dividing a user's weights by the greatest changes no share, and keeps them within a double.
    SELECT *, pow(2, doublings - greatest(0, max(doublings) OVER (PARTITION BY renumbered, uid))) AS w FROM exponents
)
SELECT *, if(n > 0, 1 / n, NULL) AS linear,
       if(n > 2, if(p IN (1, n), 0.4, 0.2 / (n - 2)), linear) AS position_based,
       w / nullif(sum(w) OVER (PARTITION BY renumbered, uid), 0) AS time_decay
FROM weighed
