-- uses: clean_ads
SELECT campaign_id,
       sum(impressions)::BIGINT AS total_impressions,
       sum(clicks)::BIGINT AS total_clicks,
       sum(spend_usd)::DECIMAL(22, 2) AS total_spend,
       sum((ctr * 10000)::BIGINT) / (count(*) * 10000) AS avg_daily_ctr,
       count(DISTINCT date)::INT AS active_days
FROM clean_ads
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
