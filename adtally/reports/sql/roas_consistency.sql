-- uses: campaign_master
SELECT channel, campaign_type,
       count(*)::INT AS months, count(*) FILTER (is_good)::INT AS good_months,
       min(pooled) AS lowest_roas, median(pooled) AS median_roas, max(pooled) AS highest_roas,
       CASE good_months WHEN months THEN 'always' WHEN 0 THEN 'never' ELSE 'mixed' END AS verdict
FROM (
    SELECT channel, campaign_type, sum(total_revenue)::DOUBLE / sum(total_spend) AS pooled,
           2 * sum(total_revenue) >= 3 * sum(total_spend) AS is_good
    FROM campaign_master
    WHERE channel IS NOT NULL AND campaign_type IS NOT NULL AND start_date IS NOT NULL
    GROUP BY channel, campaign_type, strftime(start_date, '%Y-%m')
)
GROUP BY channel, campaign_type
