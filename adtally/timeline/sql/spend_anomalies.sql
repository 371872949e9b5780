-- uses: clean_ads
WITH spending AS (
    SELECT campaign_id, date, sum(spend_usd)::DECIMAL(22, 2) AS spend FROM clean_ads GROUP BY ALL
), compared AS (
    SELECT campaign_id, today.date, today.spend, count(*)::INT AS history_days,
           median(past.spend::DECIMAL(23, 3)) AS usual
    FROM spending AS today JOIN spending AS past USING (campaign_id)
    WHERE today.date - past.date BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT campaign_id, date, spend, usual::DOUBLE AS usual_spend, history_days,
       if(spend > usual, 'spike', 'drop') AS direction
FROM compared
WHERE history_days >= 7 AND (spend > 3 * usual OR 3 * spend < usual)
