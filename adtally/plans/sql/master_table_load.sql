-- uses: campaign_master
-- Means are cast through their text, which holds an exact tie as a tie.
SELECT * REPLACE (
    total_spend::DECIMAL(12, 2) AS total_spend,
    printf('%.14f', avg_daily_ctr)::DECIMAL(8, 4) AS avg_daily_ctr,
    total_conversions::INT AS total_conversions,
    total_revenue::DECIMAL(12, 2) AS total_revenue,
    avg_order_value::VARCHAR::DECIMAL(10, 2) AS avg_order_value,
    ctr::DECIMAL(8, 4) AS ctr,
    cvr::DECIMAL(8, 4) AS cvr,
    cpc::DECIMAL(10, 2) AS cpc,
    cpa::DECIMAL(10, 2) AS cpa,
    roas::DECIMAL(8, 2) AS roas,
    roi_pct::DECIMAL(8, 1) AS roi_pct,
    cpm::DECIMAL(10, 2) AS cpm,
    revenue_per_click::DECIMAL(10, 2) AS revenue_per_click
)
FROM campaign_master
WHERE greatest(length(campaign_id), length(region)) <= 20
  AND greatest(length(channel), length(campaign_type), 0) <= 30
  AND coalesce(length(campaign_name), 0) <= 100
  AND greatest(total_spend, total_revenue) < 1e10
  AND greatest(abs(avg_order_value), abs(cpc), abs(cpa), cpm, abs(revenue_per_click)) < 1e8
  AND abs(total_conversions) < 2 ** 31 AND abs(avg_daily_ctr) < 1e4 AND roas < 1e6 AND roi_pct < 1e7
