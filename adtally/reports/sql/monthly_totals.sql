-- uses: master_groups
SELECT month, spend, revenue, campaigns, round_even(pooled_roas * 100, 0) / 100 AS roas
FROM master_groups
WHERE month IS NOT NULL
