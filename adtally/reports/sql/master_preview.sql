-- uses: campaign_master
SELECT * FROM campaign_master ORDER BY campaign_id LIMIT 5
