-- uses: clean_ads, campaign_master
SELECT campaign_id,
       count(DISTINCT date) FILTER (early)::INT AS early_days,
       sum(if(early, spend_usd, 0))::DECIMAL(22, 2) AS early_spend,
       count(DISTINCT date) FILTER (NOT early)::INT AS overdue_days,
       sum(if(early, 0, spend_usd))::DECIMAL(22, 2) AS overdue_spend,
       sum(spend_usd)::DOUBLE / total_spend AS outside_share
FROM (
    SELECT campaign_id, date, spend_usd, total_spend, coalesce(date < start_date, false) AS early
    FROM clean_ads JOIN campaign_master USING (campaign_id)
    WHERE date < start_date OR date >= end_date
)
GROUP BY campaign_id, total_spend
