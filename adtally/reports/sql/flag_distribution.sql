-- uses: campaign_master
SELECT underperforming_flags, count(*) AS campaigns FROM campaign_master GROUP BY ALL
