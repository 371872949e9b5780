-- uses: master_groups
SELECT grain AS dimension,
       first(label ORDER BY score DESC, label) FILTER (label IS NOT NULL) AS best_label,
       first(label ORDER BY score, label) FILTER (label IS NOT NULL) AS worst_label
FROM (
    SELECT grain, coalesce(channel, campaign_type, region) AS label, round(mean_roas, 12) AS score
    FROM master_groups
    WHERE grain IN ('channel', 'campaign_type', 'region')
)
GROUP BY grain
