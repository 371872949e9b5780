-- uses: master_groups, best_worst_groups, wasted_spend
SELECT (SELECT best_label FROM best_worst_groups WHERE dimension = 'channel') AS best_channel,
       (SELECT worst_label FROM best_worst_groups WHERE dimension = 'channel') AS worst_channel,
       (SELECT best_label FROM best_worst_groups WHERE dimension = 'campaign_type') AS best_type,
       (SELECT underperformers FROM master_groups WHERE grain = 'all') AS underperf_n,
       total_waste
FROM wasted_spend
