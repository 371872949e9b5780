-- uses: campaign_master
SELECT campaign_id, underperforming_flags,
       CASE underperforming_flags
            WHEN 3 THEN 'PAUSE IMMEDIATELY' WHEN 2 THEN 'REVIEW & OPTIMIZE' ELSE 'MONITOR'
       END AS recommended_action
FROM campaign_master
