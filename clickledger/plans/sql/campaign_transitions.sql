-- uses: clicks
WITH walks AS (
    SELECT ['start'] || list(campaign_id ORDER BY t, campaign) || [if(won_id IS NULL, 'lost', 'won')] AS states
    FROM (SELECT *, if(conversion = 1, conversion_id, NULL) AS won_id FROM clicks WHERE campaign IS NOT NULL)
    GROUP BY uid, won_id
)
SELECT source, target, count(*) AS steps, count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
FROM (SELECT unnest(states[:-2]) AS source, unnest(states[2:]) AS target FROM walks)
WHERE source <> target
GROUP BY source, target
