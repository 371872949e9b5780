-- uses: campaign_master
SELECT campaign_id, channel, campaign_type, ctr, cvr, roas, underperforming_flags, performance_tier
FROM campaign_master
WHERE underperforming_flags >= 2
ORDER BY roas, campaign_id
LIMIT 10
