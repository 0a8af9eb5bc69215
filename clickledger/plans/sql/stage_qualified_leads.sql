SELECT * EXCLUDE (origin), lower(trim(origin, ' ')) AS acquisition_channel
FROM qualified_leads
WHERE mql_id IS NOT NULL
