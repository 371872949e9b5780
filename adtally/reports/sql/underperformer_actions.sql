-- uses: campaign_master, kpi_thresholds, recommended_actions
SELECT campaign_id, channel, campaign_type, region,
       round(100 * ctr, 2) AS ctr_pct,
       (SELECT round(100 * ctr_p25::DECIMAL(12, 6), 2)::DOUBLE FROM kpi_thresholds)
           AS ctr_threshold_pct,
       round(100 * cvr, 2) AS cvr_pct,
       (SELECT round(100 * cvr_p25::DECIMAL(12, 6), 2)::DOUBLE FROM kpi_thresholds)
           AS cvr_threshold_pct,
       roas, underperforming_flags, performance_tier,
       round(total_spend)::BIGINT AS spend_at_risk,
       recommended_action
FROM campaign_master NATURAL JOIN recommended_actions
WHERE underperforming_flags >= 2
