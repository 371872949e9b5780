-- uses: rounded_groups
SELECT campaign_type,
       max(avg_roas) FILTER (channel = 'Email') AS email_roas,
       max(avg_roas) FILTER (channel = 'Paid Search') AS paid_search_roas,
       max(avg_roas) FILTER (channel = 'Social Media') AS social_roas,
       max(avg_roas) FILTER (channel = 'Display') AS display_roas,
       max(avg_roas) FILTER (channel = 'Referral') AS referral_roas,
       max(avg_roas) FILTER (grain = 'campaign_type') AS overall_avg_roas
FROM rounded_groups
WHERE grain IN ('cell', 'campaign_type')
GROUP BY campaign_type
