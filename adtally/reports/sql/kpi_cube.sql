-- uses: campaign_master
SELECT grouping(channel, campaign_type, region, month)::INT AS rolled_up,
       channel, campaign_type, region, month,
       count(*) AS campaigns,
       count(*) FILTER (underperforming_flags >= 2) AS underperformers,
       sum(total_spend)::DECIMAL(22, 2) AS spend,
       sum(total_revenue)::DECIMAL(22, 2) AS revenue,
       revenue::DOUBLE / spend AS roas
FROM (SELECT *, strftime(start_date, '%Y-%m') AS month FROM campaign_master)
GROUP BY CUBE (channel, campaign_type, region, month)
HAVING count(*) > 0
