-- uses: journey_clicks
SELECT campaign_id, count(*) AS journeys, count(*) FILTER (players = 1) AS solo_journeys,
       sum(1 / players) AS shapley_conversions, shapley_conversions / sum(shapley_conversions) OVER () AS credit_share
FROM (SELECT unnest(list(DISTINCT campaign_id)) AS campaign_id, count(DISTINCT campaign) AS players
      FROM journey_clicks WHERE campaign IS NOT NULL GROUP BY uid, conversion_id)
GROUP BY campaign_id
