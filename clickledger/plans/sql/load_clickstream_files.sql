-- uses: accepted_records
SELECT v[1]::BIGINT AS "timestamp", v[2]::BIGINT AS uid, v[3]::BIGINT AS campaign, v[4]::INTEGER AS click,
       v[5]::INTEGER AS conversion, v[6]::INTEGER AS attribution, v[7]::BIGINT AS conversion_id,
       v[8]::BIGINT AS conversion_timestamp, v[9]::INTEGER AS click_pos, v[10]::INTEGER AS click_nb,
       v[11]::DECIMAL(28, 18) AS cost, v[12]::DECIMAL(28, 18) AS cpo, v[13]::BIGINT AS time_since_last_click,
       v[14]::BIGINT AS cat1, v[15]::BIGINT AS cat2, v[16]::BIGINT AS cat3, v[17]::BIGINT AS cat4,
       v[18]::BIGINT AS cat5, v[19]::BIGINT AS cat6, v[20]::BIGINT AS cat7, v[21]::BIGINT AS cat8,
       v[22]::BIGINT AS cat9
FROM accepted_records
WHERE table_name = 'ad_events'
