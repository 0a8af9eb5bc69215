-- uses: clicks
-- The clicks that belong to a journey, each with the campaigns that open and close it.
SELECT *,
       first_value(campaign_id) OVER (PARTITION BY uid, conversion_id ORDER BY t, campaign NULLS LAST) AS opener,
       first_value(campaign_id) OVER (PARTITION BY uid, conversion_id ORDER BY t DESC, campaign NULLS LAST) AS closer
FROM clicks
WHERE conversion = 1 AND conversion_id IS NOT NULL
