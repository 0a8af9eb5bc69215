-- uses: stage_ad_events
SELECT md5(concat_ws('-', user_id, click_timestamp_rel, ifnull(campaign_id, '_dbt_utils_surrogate_key_null_')))
           AS touchpoint_id,
       * EXCLUDE (is_click)
FROM stage_ad_events
WHERE is_click = 1
