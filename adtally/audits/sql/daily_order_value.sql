SELECT * REPLACE (
    if(conversions > 0, round_even(revenue_usd::DOUBLE / conversions * 100, 0) / 100, 0)
        ::DECIMAL(12, 2) AS avg_order_value
)
FROM daily_conversions
