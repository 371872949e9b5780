-- uses: rounded_groups
SELECT channel, campaigns, total_spend, total_revenue, roas, avg_ctr_pct, avg_cvr_pct, avg_cpa,
       rank() OVER (ORDER BY round(pooled_roas, 12) DESC)::INT AS roas_rank,
       rank() OVER (ORDER BY round(mean_ctr, 14) DESC)::INT AS ctr_rank
FROM rounded_groups
WHERE grain = 'channel'
