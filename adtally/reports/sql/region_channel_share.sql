-- uses: rounded_groups
SELECT region, channel, campaigns, total_spend, total_revenue, avg_roas,
       round((100 * spend::DOUBLE / sum(spend) OVER same_region)::DECIMAL(30, 10), 1)::DOUBLE
           AS pct_of_region_spend
FROM rounded_groups
WHERE grain = 'market'
WINDOW same_region AS (PARTITION BY region)
