-- uses: stage_qualified_leads
SELECT md5(k) AS channel_id, k AS channel_key, k AS channel_name,
       if(k = 'direct_traffic', 'Direct', ifnull(array_to_string(
           [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(replace(k, '_', ' '), '[\pL\pN]+|[^\pL\pN]+')],
           ''), '')) AS channel_label,
       ifnull(kind, 'Other') AS channel_type
FROM (SELECT DISTINCT acquisition_channel AS k FROM stage_qualified_leads)
LEFT JOIN (VALUES ('organic_search', 'Owned / Earned'), ('referral', 'Owned / Earned'),
                  ('direct_traffic', 'Owned / Earned'), ('paid_search', 'Paid'), ('social_media', 'Social'),
                  ('email', 'CRM')) AS taxonomy(k, kind) USING (k)
WHERE k IS NOT NULL
