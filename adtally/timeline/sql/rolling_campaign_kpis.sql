-- uses: campaign_daily_kpis
SELECT campaign_id, date,
       (sum(spend) OVER one_week)::DECIMAL(22, 2) AS spend_7d,
       (sum(revenue) OVER one_week)::DECIMAL(22, 2) AS revenue_7d,
       revenue_7d::DOUBLE / nullif(spend_7d, 0) AS roas_7d,
       (sum(spend) OVER four_weeks)::DECIMAL(22, 2) AS spend_28d,
       (sum(revenue) OVER four_weeks)::DECIMAL(22, 2) AS revenue_28d,
       revenue_28d::DOUBLE / nullif(spend_28d, 0) AS roas_28d
FROM campaign_daily_kpis
WINDOW one_week AS (PARTITION BY campaign_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY campaign_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
