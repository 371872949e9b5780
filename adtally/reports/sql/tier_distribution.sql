-- uses: campaign_master
SELECT performance_tier, count(*) AS campaigns,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct
FROM campaign_master
GROUP BY performance_tier
