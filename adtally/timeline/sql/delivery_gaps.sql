-- uses: clean_ads, campaign_master, campaign_calendar
WITH dark AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY campaign_id ORDER BY date) AS stretch
    FROM campaign_calendar
    SEMI JOIN campaign_master USING (campaign_id)
    ANTI JOIN clean_ads USING (campaign_id, date)
    WHERE date <= (SELECT max(date) FROM clean_ads)
)
SELECT campaign_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days,
       sum(planned_spend) AS missed_budget
FROM dark
GROUP BY campaign_id, stretch
