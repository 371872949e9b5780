-- uses: campaign_master
SELECT campaign_id, channel,
       quantile_cont(ctr, 0.25) OVER peers AS peer_ctr_p25,
       quantile_cont(cvr, 0.25) OVER peers AS peer_cvr_p25,
       if(ctr < round(peer_ctr_p25, 6), 1, 0) + if(cvr < round(peer_cvr_p25, 6), 1, 0)
           + if(roas < 1.5, 1, 0) AS peer_flags,
       underperforming_flags,
       (peer_flags >= 2) <> (underperforming_flags >= 2) AS verdict_changed
FROM campaign_master
WINDOW peers AS (PARTITION BY channel)
