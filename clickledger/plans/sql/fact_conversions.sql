-- uses: journey_clicks
SELECT md5(uid || '-' || conversion_id) AS conversion_key, CAST(uid AS VARCHAR) AS user_id,
       CAST(conversion_id AS VARCHAR) AS conversion_id, max(n) AS total_touches, min(t) AS first_touch_rel,
       max(t) AS last_touch_rel, max(converted_at) AS conversion_timestamp_rel,
       max(t) - min(t) AS journey_span_seconds, sum(cost) AS total_journey_cost, max(cpo) AS cost_per_order
FROM journey_clicks
GROUP BY uid, journey_clicks.conversion_id
