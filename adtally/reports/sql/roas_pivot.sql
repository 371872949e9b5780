-- uses: master_groups
WITH cells AS (
    SELECT * FROM master_groups WHERE channel IS NOT NULL AND campaign_type IS NOT NULL
), grid AS (
    SELECT channel, unnest((SELECT list(DISTINCT campaign_type) FROM cells)) AS campaign_type
    FROM (SELECT DISTINCT channel FROM cells)
)
SELECT channel, campaign_type, coalesce(campaigns, 0) AS campaigns,
       round_even(mean_roas * 100, 0) / 100 AS avg_roas
FROM grid LEFT JOIN cells USING (channel, campaign_type)
