-- uses: clean_campaigns
SELECT campaign_id, count(*) AS copies
FROM clean_campaigns
GROUP BY campaign_id
HAVING count(*) > 1
