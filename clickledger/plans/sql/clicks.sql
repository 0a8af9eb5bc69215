-- The usable clicks. p is a click's delivered position and n its journey's delivered length.
SELECT uid, campaign, CAST(campaign AS VARCHAR) AS campaign_id, "timestamp" AS t, ifnull(cost, 0) AS cost,
       ifnull(conversion, 0) AS conversion, ifnull(attribution = 1, false) AS claimed,
       nullif(conversion_id, -1) AS conversion_id, nullif(conversion_timestamp, -1) AS converted_at,
       nullif(click_pos, -1) AS p, nullif(click_nb, -1) AS n, cpo,
       [cat1, cat2, cat3, cat4, cat5, cat6, cat7, cat8, cat9] AS categories
FROM ad_events
WHERE click = 1 AND uid IS NOT NULL AND "timestamp" IS NOT NULL
