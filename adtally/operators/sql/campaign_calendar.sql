-- uses: clean_campaigns
SELECT campaign_id, start_date + elapsed::INT AS date, elapsed::INT + 1 AS day_number,
       budget_usd::DOUBLE / duration_days AS planned_spend
FROM (SELECT *, unnest(range(duration_days)) AS elapsed FROM clean_campaigns)
