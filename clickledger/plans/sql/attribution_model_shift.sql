-- uses: attribution_comparison
WITH wide AS (
    SELECT campaign_id,
           ifnull(max(attributed_conversions) FILTER (attribution_model = 'last_click'), 0) AS last_click,
           ifnull(max(attributed_conversions) FILTER (attribution_model = 'first_click'), 0) AS first_click,
           ifnull(max(attributed_conversions) FILTER (attribution_model = 'linear'), 0) AS linear,
           ifnull(max(attributed_conversions) FILTER (attribution_model = 'time_decay'), 0) AS time_decay,
           ifnull(max(attributed_conversions) FILTER (attribution_model = 'position_based'), 0) AS position_based
    FROM attribution_comparison GROUP BY campaign_id
), ranked AS (
    SELECT *, CAST([rank() OVER (ORDER BY last_click DESC), rank() OVER (ORDER BY first_click DESC),
                    rank() OVER (ORDER BY linear DESC), rank() OVER (ORDER BY time_decay DESC),
                    rank() OVER (ORDER BY position_based DESC)] AS INTEGER[]) AS ranks
    FROM wide
)
SELECT * EXCLUDE (ranks), list_min(ranks) AS best_rank, list_max(ranks) AS worst_rank,
       worst_rank - best_rank AS rank_spread,
       CASE greatest(first_click, last_click, linear, position_based, time_decay)
           WHEN first_click THEN 'first_click' WHEN last_click THEN 'last_click' WHEN linear THEN 'linear'
           WHEN position_based THEN 'position_based' ELSE 'time_decay' END AS best_model
FROM ranked
