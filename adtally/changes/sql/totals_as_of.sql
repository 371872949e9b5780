-- uses: clean_ads, clean_conversions
-- Each campaign id's totals at every Monday and month start, worked out afresh for each.
WITH span AS (
    SELECT min(received_at) AS earliest, max(received_at) AS latest
    FROM (FROM ad_performance UNION ALL BY NAME FROM daily_conversions)
), cutoffs AS (
    SELECT 'week' AS period,
           unnest(generate_series(date_trunc('week', earliest), latest, INTERVAL 7 DAYS)) AS cutoff
    FROM span
    UNION ALL
    SELECT 'month',
           unnest(generate_series(date_trunc('month', earliest), latest, INTERVAL 1 MONTH))
               + INTERVAL 1 MONTH
    FROM span
), delivery AS (
    SELECT period, cutoff, campaign_id, sum(impressions) AS shown, sum(clicks) AS clicked,
           sum(spend_usd)::DECIMAL(22, 2) AS total_spend, count(DISTINCT date)::INT AS active_days
    FROM cutoffs JOIN clean_ads ON received_at < cutoff GROUP BY ALL
), orders AS (
    SELECT period, cutoff, campaign_id, sum(conversions) AS converted, sum(revenue_usd) AS earned
    FROM cutoffs JOIN clean_conversions ON received_at < cutoff GROUP BY ALL
)
SELECT period, cutoff, campaign_id, total_spend,
       coalesce(earned, 0)::DECIMAL(22, 2) AS total_revenue, active_days,
       round_even(clicked / shown * 10000, 0) / 10000 + 0 AS ctr,
       round_even(coalesce(converted, 0) / nullif(clicked, 0) * 10000, 0) / 10000 + 0 AS cvr,
       round_even(total_revenue::DOUBLE / total_spend::DOUBLE * 100, 0) / 100 AS roas
FROM delivery LEFT JOIN orders USING (period, cutoff, campaign_id)
WHERE ctr BETWEEN 0 AND 1 AND coalesce(cvr BETWEEN 0 AND 1, true)
