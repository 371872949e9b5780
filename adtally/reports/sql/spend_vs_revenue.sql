-- uses: campaign_master
SELECT campaign_id, channel, total_spend, total_revenue, 40 * roas AS bubble_size
FROM campaign_master
WHERE channel IS NOT NULL
