-- uses: campaign_master, campaign_daily_kpis
WITH balances AS (
    SELECT campaign_id, date, sum(revenue - spend) OVER so_far AS balance,
           balance >= 0 AND sum(spend) OVER so_far > 0 AS covered
    FROM campaign_daily_kpis
    WINDOW so_far AS (PARTITION BY campaign_id ORDER BY date)
), outlook AS (
    SELECT *, bool_and(covered) OVER (PARTITION BY campaign_id ORDER BY date DESC) AS for_good
    FROM balances
)
SELECT campaign_id,
       min(date) FILTER (covered) AS first_payback,
       min(date) FILTER (for_good) AS lasting_payback,
       coalesce(max(-balance) FILTER (balance < 0), 0)::DECIMAL(22, 2) AS deepest_loss,
       coalesce(arg_max(balance, date), 0)::DECIMAL(22, 2) AS final_balance
FROM campaign_master LEFT JOIN outlook USING (campaign_id)
GROUP BY campaign_id
