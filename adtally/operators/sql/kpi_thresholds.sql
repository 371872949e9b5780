-- uses: campaign_master
SELECT quantile_cont(ctr, 0.25) AS ctr_p25,
       quantile_cont(cvr, 0.25) AS cvr_p25,
       count(ctr) AS ctr_values,
       count(cvr) AS cvr_values,
       count(*) FILTER (flag_low_ctr) AS low_ctr_campaigns,
       count(*) FILTER (flag_low_cvr) AS low_cvr_campaigns
FROM campaign_master
