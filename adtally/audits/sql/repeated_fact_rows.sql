SELECT source_name, campaign_id, count(*) AS row_count,
       count(*) FILTER (copy_no > 1) AS surplus_rows,
       coalesce(sum(usd), 0)::DECIMAL(22, 2) AS total_usd,
       coalesce(sum(usd) FILTER (copy_no > 1), 0)::DECIMAL(22, 2) AS surplus_usd
FROM (
    SELECT 'ads' AS source_name, campaign_id, spend_usd AS usd,
           row_number() OVER (PARTITION BY campaign_id, date, impressions, clicks, spend_usd)
               AS copy_no
    FROM ad_performance
    UNION ALL
    SELECT 'conversions', campaign_id, revenue_usd,
           row_number()
               OVER (PARTITION BY campaign_id, date, conversions, revenue_usd, avg_order_value)
    FROM daily_conversions
)
GROUP BY source_name, campaign_id
HAVING max(copy_no) > 1
