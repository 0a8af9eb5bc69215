-- uses: stage_qualified_leads, stage_closed_leads
SELECT lead.* EXCLUDE (landing_page_id), first_contact_date AS date_id, md5(acquisition_channel) AS channel_id,
       deal.* EXCLUDE (mql_id), deal.mql_id IS NOT NULL AS is_closed,
       CAST(date_diff('day', first_contact_date, won_date) AS INTEGER) AS days_to_close
FROM stage_qualified_leads AS lead
LEFT JOIN stage_closed_leads AS deal ON deal.mql_id = lead.mql_id
