-- uses: campaign_master
SELECT segment,
       count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT campaign_id) FILTER (underperforming_flags >= 2) AS underperformers,
       sum(targeted_spend)::DECIMAL(22, 2) AS targeted_spend,
       sum(part * total_spend) AS allocated_spend,
       sum(part * total_revenue) AS allocated_revenue,
       allocated_revenue / allocated_spend AS roas
FROM (
    SELECT *, targeted_spend::DOUBLE / sum(targeted_spend) OVER (PARTITION BY campaign_id) AS part
    FROM audience_segments JOIN campaign_master USING (campaign_id)
    WHERE segment IS NOT NULL AND targeted_spend > 0
)
GROUP BY segment
