-- uses: campaign_master
SELECT region, channel,
       row_number() OVER (market ORDER BY roas DESC, campaign_id)::INT AS market_position,
       campaign_id, total_spend, roas,
       (sum(total_revenue) OVER market)::DOUBLE / sum(total_spend) OVER market AS market_roas
FROM campaign_master
WINDOW market AS (PARTITION BY region, channel)
QUALIFY market_position <= 10
