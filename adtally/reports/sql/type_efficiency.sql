-- uses: master_groups
SELECT campaign_type,
       round_even(mean_roas * 1000, 0) / 1000 AS avg_roas,
       round_even(mean_cvr * 1000, 0) / 1000 AS avg_cvr,
       round_even(mean_cpa * 1000, 0) / 1000 AS avg_cpa,
       revenue AS total_rev
FROM master_groups
WHERE grain = 'campaign_type' AND campaign_type IS NOT NULL
