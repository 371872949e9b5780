-- uses: clean_campaigns, campaign_rollup
SELECT * FROM clean_campaigns LEFT JOIN campaign_rollup USING (campaign_id)
