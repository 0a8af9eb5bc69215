-- uses: journey_clicks
SELECT uid, conversion_id, opener, closer, min(t) AS first_t, max(t) AS last_t, max(converted_at) AS converted_at
FROM journey_clicks
GROUP BY uid, conversion_id, opener, closer
