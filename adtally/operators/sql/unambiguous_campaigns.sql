-- uses: clean_campaigns
SELECT *
FROM clean_campaigns
WHERE campaign_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY campaign_id) = 1
