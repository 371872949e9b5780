-- uses: rounded_groups
SELECT month, campaigns AS campaigns_started, total_spend, total_revenue, roas AS monthly_roas,
       avg_ctr_pct,
       round(revenue - previous)::BIGINT AS mom_revenue_delta,
       round((100 * (revenue - previous)::DOUBLE / nullif(previous, 0))::DECIMAL(30, 10), 1)::DOUBLE
           AS mom_change_pct
FROM (
    SELECT *, lag(revenue) OVER (ORDER BY month NULLS LAST) AS previous
    FROM rounded_groups
    WHERE grain = 'month'
)
