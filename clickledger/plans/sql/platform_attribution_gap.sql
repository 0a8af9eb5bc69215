-- uses: journey_clicks
SELECT campaign_id, count(*) AS touched_journeys, count(*) FILTER (closed) AS closed_journeys,
       touched_journeys - closed_journeys AS assisted_journeys, count(*) FILTER (claimed) AS claimed_journeys,
       count(*) FILTER (claimed AND NOT closed) AS claimed_not_closed,
       count(*) FILTER (closed AND NOT claimed) AS closed_not_claimed
FROM (SELECT campaign_id, bool_or(claimed) AS claimed, bool_or(campaign_id IS NOT DISTINCT FROM closer) AS closed
      FROM journey_clicks GROUP BY uid, conversion_id, campaign_id)
GROUP BY campaign_id
