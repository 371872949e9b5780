-- uses: totals_as_of, campaign_history
WITH masters AS (
    SELECT cutoff, campaign_id, channel, budget_usd, total_spend, total_revenue, active_days,
           ctr, cvr, roas,
           (ctr < round(quantile_cont(ctr, 0.25) OVER peers, 6))::INT
               + coalesce(cvr < round(quantile_cont(cvr, 0.25) OVER peers, 6), false)::INT
               + (roas < 1.5)::INT AS underperforming_flags,
           CASE WHEN roas <= 0.5 THEN 'Poor' WHEN roas <= 1.5 THEN 'Below Average'
                WHEN roas <= 3 THEN 'Good' ELSE 'Excellent' END AS performance_tier
    FROM totals_as_of JOIN campaign_history USING (campaign_id)
    WHERE period = 'month' AND budget_usd > 0
      AND coalesce(valid_from < cutoff, true) AND coalesce(valid_to >= cutoff, true)
    WINDOW peers AS (PARTITION BY cutoff)
)
SELECT strftime(own.cutoff - INTERVAL 1 MONTH, '%Y-%m') AS month, own.* EXCLUDE (cutoff),
       earlier.performance_tier AS previous_tier
FROM masters AS own
LEFT JOIN masters AS earlier
    ON earlier.campaign_id = own.campaign_id AND earlier.cutoff = own.cutoff - INTERVAL 1 MONTH
