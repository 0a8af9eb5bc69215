SELECT * FROM (
    SELECT unnest([if(uid IS NULL, 'uid', NULL), if("timestamp" IS NULL, 'timestamp', NULL),
                   if(campaign IS NULL, 'campaign', NULL), if(cost IS NULL, 'cost', NULL)]) AS column_name,
           "timestamp", uid, campaign, click, cost, load_day
    FROM ad_events
)
WHERE column_name IS NOT NULL
