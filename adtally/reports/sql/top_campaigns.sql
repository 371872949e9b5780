-- uses: campaign_master, roas_quartiles
SELECT campaign_id, channel, campaign_type, region,
       round(total_spend)::BIGINT AS spend, round(total_revenue)::BIGINT AS revenue, roas,
       round(100 * ctr, 2) AS ctr_pct, round(100 * cvr, 2) AS cvr_pct,
       round(cpa::DECIMAL(18, 2))::BIGINT AS cpa, performance_tier, roas_quartile
FROM campaign_master NATURAL JOIN roas_quartiles
WHERE roas_position <= 10
