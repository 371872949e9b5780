-- uses: clean_campaigns, campaign_master
WITH facts AS (
    SELECT 'ads' AS source_name, campaign_id, spend_usd AS usd,
           CASE WHEN impressions IS NULL OR impressions <= 0 THEN 'no_impressions'
                WHEN spend_usd IS NULL OR spend_usd <= 0 THEN 'no_spend'
                WHEN clicks IS NULL THEN 'missing_clicks'
                WHEN round_even(clicks / impressions * 10000, 0) > 5000 THEN 'ctr_outlier'
           END AS dropped
    FROM ad_performance
    UNION ALL
    SELECT 'conversions', campaign_id, revenue_usd, NULL FROM daily_conversions
)
SELECT source_name,
       CASE WHEN dropped IS NOT NULL THEN dropped
            WHEN campaign_id IS NULL THEN 'missing_id'
            WHEN campaign_id IN (SELECT campaign_id FROM campaign_master) THEN 'published'
            WHEN campaign_id IN (SELECT campaign_id FROM clean_campaigns) THEN 'quarantined'
            WHEN campaign_id IN (SELECT campaign_id FROM campaigns) THEN 'no_budget'
            ELSE 'unknown_campaign'
       END AS fate,
       count(*) AS row_count,
       coalesce(sum(usd), 0)::DECIMAL(22, 2) AS raw_usd,
       coalesce(sum(usd) FILTER (dropped IS NULL AND usd > 0), 0)::DECIMAL(22, 2) AS clean_usd
FROM facts
GROUP BY source_name, fate
