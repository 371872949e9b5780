-- uses: campaign_master
SELECT campaign_id, ctr, cvr, roas, COLUMNS('^flag_low_'), underperforming_flags
FROM campaign_master
