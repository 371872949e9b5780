-- uses: clean_ads, clean_conversions
WITH delivery AS (
    SELECT campaign_id, date, sum(impressions) AS shown, sum(clicks) AS clicked,
           sum(spend_usd) AS spent
    FROM clean_ads GROUP BY ALL
), orders AS (
    SELECT campaign_id, date, sum(conversions) AS converted, sum(revenue_usd) AS earned
    FROM clean_conversions GROUP BY ALL
)
SELECT campaign_id, date,
       coalesce(shown, 0)::BIGINT AS impressions,
       coalesce(clicked, 0)::BIGINT AS clicks,
       coalesce(spent, 0)::DECIMAL(22, 2) AS spend,
       coalesce(converted, 0)::BIGINT AS conversions,
       coalesce(earned, 0)::DECIMAL(22, 2) AS revenue,
       round_even(clicks / nullif(impressions, 0) * 10000, 0) / 10000 + 0 AS ctr,
       round_even(conversions / nullif(clicks, 0) * 10000, 0) / 10000 + 0 AS cvr,
       round_even(revenue::DOUBLE / nullif(spend, 0)::DOUBLE * 100, 0) / 100 AS roas
FROM delivery FULL JOIN orders USING (campaign_id, date)
WHERE campaign_id IS NOT NULL AND date IS NOT NULL
