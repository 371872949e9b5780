-- uses: campaign_master, campaign_daily_kpis
SELECT *, (sum(revenue) OVER so_far)::DOUBLE / nullif(sum(spend) OVER so_far, 0) AS cumulative_roas
FROM (
    SELECT strftime(start_date, '%Y-%m') AS start_month,
           ((date - start_date) // 7)::INT AS week_number,
           count(DISTINCT campaign_id) AS campaigns,
           sum(spend)::DECIMAL(22, 2) AS spend, sum(revenue)::DECIMAL(22, 2) AS revenue
    FROM campaign_daily_kpis JOIN campaign_master USING (campaign_id)
    WHERE date >= start_date
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY start_month ORDER BY week_number)
