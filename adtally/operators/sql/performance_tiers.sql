-- uses: campaign_master
SELECT campaign_id, roas, performance_tier FROM campaign_master
