-- uses: campaign_master
-- The unrounded measures of the whole master (grain 'all') and of each grouping that is reported.
SELECT CASE grouping(region, channel, campaign_type, month)
            WHEN 15 THEN 'all' WHEN 11 THEN 'channel' WHEN 13 THEN 'campaign_type'
            WHEN 7 THEN 'region' WHEN 14 THEN 'month' WHEN 3 THEN 'market' WHEN 9 THEN 'cell'
       END AS grain,
       region, channel, campaign_type, month,
       count(*) AS campaigns,
       count(*) FILTER (underperforming_flags >= 2) AS underperformers,
       sum(total_spend)::DECIMAL(22, 2) AS spend,
       sum(total_revenue)::DECIMAL(22, 2) AS revenue,
       sum(total_revenue)::DOUBLE / sum(total_spend)::DOUBLE AS pooled_roas,
       sum(ctr::DECIMAL(18, 4))::DOUBLE / count(ctr) AS mean_ctr,
       sum(cvr::DECIMAL(18, 4))::DOUBLE / count(cvr) AS mean_cvr,
       sum(cpa::DECIMAL(18, 2))::DOUBLE / count(cpa) AS mean_cpa,
       sum(roas::DECIMAL(18, 2))::DOUBLE / count(roas) AS mean_roas
FROM (SELECT *, strftime(start_date, '%Y-%m') AS month FROM campaign_master)
GROUP BY GROUPING SETS (
    (), (channel), (campaign_type), (region), (month), (region, channel), (channel, campaign_type)
)
