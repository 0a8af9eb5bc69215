-- uses: journey_clicks
WITH marked AS (
    SELECT *,
           campaign IS DISTINCT FROM lag(campaign) OVER (PARTITION BY uid, conversion_id ORDER BY t, campaign) AS moves
    FROM journey_clicks WHERE campaign IS NOT NULL
), spelled AS (
    SELECT string_agg(campaign_id, '>' ORDER BY t, campaign) FILTER (moves) AS campaign_path,
           CAST(count(*) FILTER (moves) AS INTEGER) AS step_count, sum(cost) AS spend
    FROM marked GROUP BY uid, conversion_id
)
SELECT campaign_path, CAST(row_number() OVER (ORDER BY count(*) DESC, campaign_path) AS INTEGER) AS path_rank,
       step_count, count(*) AS journeys, sum(spend) AS total_spend
FROM spelled
WHERE step_count >= 2
GROUP BY campaign_path, step_count
QUALIFY path_rank <= 100
