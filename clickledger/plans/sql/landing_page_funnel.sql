-- uses: stage_qualified_leads
SELECT landing_page_id, acquisition_channel, count(DISTINCT mql_id) AS total_leads,
       count(DISTINCT mql_id) FILTER (mql_id IN (SELECT mql_id FROM closed_leads)) AS closed_leads,
       count(DISTINCT mql_id) FILTER (mql_id IN (SELECT mql_id FROM closed_leads)) / total_leads AS close_rate
FROM stage_qualified_leads
GROUP BY landing_page_id, acquisition_channel
