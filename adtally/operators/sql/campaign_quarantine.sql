-- uses: screened_campaigns
SELECT campaign_id, campaign_name, budget_usd, total_spend, ctr, cvr, reason
FROM screened_campaigns
WHERE reason IS NOT NULL
