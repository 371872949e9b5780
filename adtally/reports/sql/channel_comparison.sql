-- uses: master_groups
SELECT channel, campaigns, spend AS total_spend, revenue AS total_rev,
       round_even(mean_ctr * 1000, 0) / 1000 AS avg_ctr,
       round_even(mean_cvr * 1000, 0) / 1000 AS avg_cvr,
       round_even(mean_roas * 1000, 0) / 1000 AS avg_roas,
       round_even(pooled_roas * 100, 0) / 100 AS roas
FROM master_groups
WHERE grain = 'channel' AND channel IS NOT NULL
