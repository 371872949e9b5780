SELECT * REPLACE (
    CASE WHEN revenue_usd < 0 THEN 0 ELSE revenue_usd END AS revenue_usd,
    coalesce(avg_order_value, 0) AS avg_order_value
)
FROM daily_conversions
