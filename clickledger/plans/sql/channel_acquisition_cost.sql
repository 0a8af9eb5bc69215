-- uses: stage_ad_events, fact_leads, won_sellers, delivered_sales
WITH booked AS (
    SELECT CAST(campaign AS VARCHAR) AS campaign_id, lower(trim(channel, ' ')) AS label
    FROM campaign_channels WHERE label <> ''
    QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY entered_on DESC, label) = 1
), rates AS (
    SELECT DISTINCT day_index, CAST(brl_rate AS DOUBLE) AS rate FROM ad_calendar
), costs AS (
    SELECT label AS channel, sum(click_cost * coalesce(rate, (SELECT avg(rate) FROM rates), 1)) AS spend
    FROM stage_ad_events LEFT JOIN booked USING (campaign_id)
    LEFT JOIN rates ON day_index = floor(click_timestamp_rel / 86400)
    GROUP BY label
), channels AS (
    SELECT channel, count(DISTINCT mql_id) AS total_leads, if(channel IS NULL, NULL, sum(spend)) AS mapped,
           total_leads > 0 AND ifnull(channel IN ('paid_search', 'display', 'display_ads', 'social', 'social_media'), false)
               AS is_paid
    FROM (SELECT acquisition_channel AS channel, mql_id FROM fact_leads UNION ALL BY NAME SELECT * FROM costs)
    GROUP BY channel
), bearing AS (
    SELECT *, if(sum(total_leads) OVER () = 0, if(channel IS NULL, 1, NULL),
                 if(is_paid OR NOT bool_or(is_paid) OVER (), nullif(total_leads, 0), NULL)) AS weight
    FROM channels
), measured AS (
    SELECT *, weight / sum(weight) OVER () * (SELECT spend FROM costs WHERE costs.channel IS NULL) AS shared,
           (SELECT count(*) FROM won_sellers WHERE acquisition_channel IS NOT DISTINCT FROM channel) AS new_sellers,
           (SELECT ifnull(sum(item_total_brl), 0) FROM won_sellers JOIN delivered_sales USING (seller_id)
            WHERE acquisition_channel IS NOT DISTINCT FROM channel AND sale_date >= won_date) AS gmv_brl
    FROM bearing
)
SELECT channel AS acquisition_channel,
       CASE WHEN channel IN ('organic_search', 'referral', 'direct_traffic') THEN 'Owned / Earned'
            WHEN channel = 'paid_search' THEN 'Paid' WHEN channel = 'social_media' THEN 'Social'
            WHEN channel = 'email' THEN 'CRM' WHEN channel IS NOT NULL THEN 'Other' END AS channel_type,
       total_leads, new_sellers,
       CASE WHEN mapped + shared IS NOT NULL THEN 'mapped and shared' WHEN mapped IS NOT NULL THEN 'mapped'
            WHEN shared IS NOT NULL THEN 'shared' ELSE 'none' END AS spend_basis,
       if(EXISTS (FROM rates), 'BRL', 'unconverted') AS spend_currency,
       ifnull(mapped, 0) AS mapped_spend, ifnull(shared, 0) AS shared_spend, mapped_spend + shared_spend AS ad_spend,
       ad_spend / nullif(total_leads, 0) AS cost_per_lead, ad_spend / nullif(new_sellers, 0) AS cac, gmv_brl,
       gmv_brl / nullif(ad_spend, 0) AS return_on_spend
FROM measured
WHERE total_leads > 0 OR spend_basis <> 'none'
