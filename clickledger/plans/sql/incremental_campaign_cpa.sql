-- uses: campaign_cpa
SELECT * FROM campaign_cpa
