-- uses: campaign_master
WITH flights AS (
    SELECT * FROM campaign_master
    WHERE region IS NOT NULL AND channel IS NOT NULL AND duration_days > 0
), rivalries AS (
    SELECT own.campaign_id, other.budget_usd,
           greatest(own.start_date, other.start_date) AS since,
           least(own.end_date, other.end_date) AS till
    FROM flights AS own JOIN flights AS other USING (region, channel)
    WHERE own.campaign_id <> other.campaign_id AND since < till
), crowds AS (
    -- The crowd is largest on a day on which one of the rivalries begins.
    SELECT campaign_id, arrival.since, count(*) AS present
    FROM (SELECT DISTINCT campaign_id, since FROM rivalries) AS arrival
    JOIN rivalries USING (campaign_id)
    WHERE rivalries.since <= arrival.since AND arrival.since < rivalries.till
    GROUP BY ALL
)
SELECT campaign_id, region, channel, coalesce(met, 0) AS rivals,
       coalesce(budgets, 0)::DECIMAL(22, 2) AS rival_budget, coalesce(peak, 0) AS peak_rivals
FROM flights
LEFT JOIN (
    SELECT campaign_id, count(*) AS met, sum(budget_usd) AS budgets FROM rivalries GROUP BY ALL
) USING (campaign_id)
LEFT JOIN (SELECT campaign_id, max(present) AS peak FROM crowds GROUP BY ALL) USING (campaign_id)
