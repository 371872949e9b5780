SELECT campaign_id, date, conversions, revenue_usd, avg_order_value AS reported_value,
       if(conversions > 0, round_even(revenue_usd::DOUBLE / conversions * 100, 0) / 100, 0)
           ::DECIMAL(12, 2) AS computed_value,
       CASE WHEN reported_value IS NULL OR computed_value IS NULL THEN 'missing'
            WHEN abs(reported_value - computed_value) > 0.01 THEN 'differs'
            ELSE 'ok'
       END AS status
FROM daily_conversions
