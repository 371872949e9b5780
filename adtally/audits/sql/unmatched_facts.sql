WITH facts AS (
    SELECT campaign_id, date, 1 AS ad, 0 AS conversion, spend_usd, NULL AS revenue_usd
    FROM ad_performance
    UNION ALL
    SELECT campaign_id, date, 0, 1, NULL, revenue_usd FROM daily_conversions
), forms AS (
    SELECT campaign_id,
           translate(trim(campaign_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS form
    FROM (SELECT campaign_id FROM facts UNION SELECT campaign_id FROM campaigns)
), listed AS (
    SELECT form, min(campaign_id) AS suggested_id
    FROM forms JOIN campaigns USING (campaign_id)
    GROUP BY form
)
SELECT campaign_id, sum(ad)::BIGINT AS ad_rows, sum(conversion)::BIGINT AS conversion_rows,
       coalesce(sum(spend_usd), 0)::DECIMAL(22, 2) AS spend,
       coalesce(sum(revenue_usd), 0)::DECIMAL(22, 2) AS revenue,
       min(date) AS first_date, max(date) AS last_date, suggested_id
FROM facts
ANTI JOIN campaigns USING (campaign_id)
JOIN forms USING (campaign_id)
LEFT JOIN listed USING (form)
GROUP BY campaign_id, suggested_id
