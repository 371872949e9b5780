-- uses: clean_ads, campaign_history
SELECT strftime(date, '%Y-%m') AS month, version_no IS NOT NULL AS matched, channel,
       count(*) AS ad_rows, count(DISTINCT ads.campaign_id) AS campaigns,
       sum(spend_usd)::DECIMAL(22, 2) AS spend
FROM clean_ads AS ads
LEFT JOIN campaign_history AS held
       ON held.campaign_id = ads.campaign_id
      AND coalesce(valid_from, '-infinity') <= date::TIMESTAMP
      AND coalesce(valid_to, 'infinity') > date::TIMESTAMP
WHERE date IS NOT NULL
GROUP BY ALL
