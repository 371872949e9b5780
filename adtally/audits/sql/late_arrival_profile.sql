-- uses: clean_ads, clean_conversions
WITH facts AS (
    SELECT 'ads' AS source_name, date, received_at, spend_usd AS usd FROM clean_ads
    UNION ALL
    SELECT 'conversions', date, received_at, revenue_usd FROM clean_conversions
), delays AS (
    SELECT source_name, (received_at::DATE - date)::INT AS delay_days, count(*) AS row_count,
           coalesce(sum(usd), 0)::DECIMAL(22, 2) AS amount_usd
    FROM facts
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER so_far / sum(row_count) OVER feed AS rows_share,
       (sum(amount_usd) OVER so_far)::DOUBLE / nullif(sum(amount_usd) OVER feed, 0) AS amount_share
FROM delays
WINDOW feed AS (PARTITION BY source_name), so_far AS (PARTITION BY source_name ORDER BY delay_days)
