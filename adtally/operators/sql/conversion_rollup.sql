-- uses: clean_conversions
SELECT campaign_id,
       coalesce(sum(conversions), 0)::BIGINT AS total_conversions,
       coalesce(sum(revenue_usd), 0)::DECIMAL(22, 2) AS total_revenue,
       sum((avg_order_value * 100)::BIGINT) / (count(*) * 100) AS avg_order_value
FROM clean_conversions
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
