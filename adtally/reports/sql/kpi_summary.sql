-- uses: rounded_groups
SELECT campaigns AS total_campaigns, total_spend, total_revenue, roas AS overall_roas,
       avg_ctr_pct, avg_cvr_pct, avg_cpa, nullif(underperformers, 0) AS underperforming_campaigns
FROM rounded_groups
WHERE grain = 'all'
