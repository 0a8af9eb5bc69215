-- uses: fact_touchpoints
SELECT DISTINCT touchpoint_id, user_id, campaign_id, click_timestamp_rel, click_position, total_clicks_in_journey,
       click_cost, is_conversion_journey, conversion_id, conversion_timestamp_rel
FROM fact_touchpoints
