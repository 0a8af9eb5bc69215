-- uses: clicks
WITH audience AS (
    SELECT campaign, uid, bool_or(conversion = 1) AS converted, count(*) OVER (PARTITION BY campaign) AS size
    FROM clicks WHERE campaign IS NOT NULL GROUP BY campaign, uid
)
SELECT CAST(a.campaign AS VARCHAR) AS campaign_a, CAST(b.campaign AS VARCHAR) AS campaign_b, a.size AS users_a,
       b.size AS users_b, count(*) AS shared_users, count(*) FILTER (a.converted AND b.converted) AS shared_converters,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience AS a JOIN audience AS b ON a.uid = b.uid AND a.campaign < b.campaign
GROUP BY a.campaign, b.campaign, a.size, b.size
