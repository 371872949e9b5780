-- uses: campaign_master, campaign_daily_kpis
SELECT campaign_id, date,
       sum(spend) OVER (PARTITION BY campaign_id ORDER BY date)::DECIMAL(22, 2) AS spend_to_date,
       budget_usd::DOUBLE * least(greatest(date - start_date + 1, 0), duration_days) / duration_days
           AS planned_to_date,
       spend_to_date / nullif(planned_to_date, 0) AS pace,
       (budget_usd - spend_to_date)::DECIMAL(22, 2) AS budget_left
FROM campaign_daily_kpis JOIN campaign_master USING (campaign_id)
WHERE spend > 0 AND duration_days > 0
