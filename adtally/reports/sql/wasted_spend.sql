-- uses: campaign_master
SELECT count(*) AS losing_campaigns, coalesce(sum(total_spend), 0)::DECIMAL(22, 2) AS total_waste
FROM campaign_master
WHERE roas < 1
