-- uses: master_groups
-- Quotients pass through a decimal, so that a tie is rounded away from zero.
SELECT *,
       round(spend)::BIGINT AS total_spend,
       round(revenue)::BIGINT AS total_revenue,
       round(pooled_roas::DECIMAL(30, 10), 2)::DOUBLE AS roas,
       round(mean_roas::DECIMAL(30, 10), 2)::DOUBLE AS avg_roas,
       round((100 * mean_ctr)::DECIMAL(30, 10), 2)::DOUBLE AS avg_ctr_pct,
       round((100 * mean_cvr)::DECIMAL(30, 10), 2)::DOUBLE AS avg_cvr_pct,
       round(mean_cpa::DECIMAL(30, 10))::BIGINT AS avg_cpa
FROM master_groups
