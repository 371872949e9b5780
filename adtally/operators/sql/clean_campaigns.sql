SELECT *, (end_date - start_date)::INT AS duration_days
FROM campaigns
WHERE budget_usd > 0
