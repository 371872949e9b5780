-- uses: campaign_enriched
SELECT * EXCLUDE (spend, revenue),
       round_even(total_clicks / total_impressions * 10000, 0) / 10000 + 0 AS ctr,
       round_even(total_conversions / nullif(total_clicks, 0) * 10000, 0) / 10000 + 0 AS cvr,
       round_even(spend / nullif(total_clicks, 0) * 100, 0) / 100 + 0 AS cpc,
       round_even(spend / nullif(total_conversions, 0) * 100, 0) / 100 + 0 AS cpa,
       round_even(revenue / spend * 100, 0) / 100 AS roas,
       round_even((revenue - spend) / spend * 100 * 10, 0) / 10 + 0 AS roi_pct,
       round_even(spend / total_impressions * 1000 * 100, 0) / 100 AS cpm,
       round_even(revenue / nullif(total_clicks, 0) * 100, 0) / 100 + 0 AS revenue_per_click
FROM (
    SELECT *, total_spend::DOUBLE AS spend, total_revenue::DOUBLE AS revenue FROM campaign_enriched
)
