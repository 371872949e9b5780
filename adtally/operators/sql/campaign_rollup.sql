-- uses: ad_rollup, conversion_rollup
SELECT ad_rollup.*,
       coalesce(total_conversions, 0) AS total_conversions,
       coalesce(total_revenue, 0) AS total_revenue,
       avg_order_value
FROM ad_rollup LEFT JOIN conversion_rollup USING (campaign_id)
