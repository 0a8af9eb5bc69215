-- uses: journey_clicks
SELECT * FROM (
    SELECT CAST(uid AS VARCHAR) AS user_id, CAST(conversion_id AS VARCHAR) AS conversion_id,
           count(*) AS observed_clicks, max(n) AS declared_clicks,
           list(DISTINCT CAST(ifnull(n, -1) AS BIGINT)) <> [count(*)] AS wrong_length,
           list_sort(list(CAST(ifnull(p, -1) AS BIGINT))) <> range(1, count(*) + 1) AS wrong_positions,
           ifnull(max(t) > max(converted_at), false) AS click_after_conversion,
           count(*) OVER (PARTITION BY journey_clicks.conversion_id) > 1 AS shared_id
    FROM journey_clicks GROUP BY uid, journey_clicks.conversion_id
)
WHERE wrong_length OR wrong_positions OR click_after_conversion OR shared_id
