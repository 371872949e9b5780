-- uses: campaign_kpis
SELECT *,
       CASE WHEN campaign_id IS NULL THEN 'missing_id'
            WHEN count(*) OVER (PARTITION BY campaign_id) > 1 THEN 'repeated_id'
            WHEN total_spend IS NULL THEN 'no_clean_ads'
            WHEN ctr < 0 OR ctr > 1 THEN 'ctr_out_of_range'
            WHEN cvr < 0 OR cvr > 1 THEN 'cvr_out_of_range'
       END AS reason
FROM campaign_kpis
