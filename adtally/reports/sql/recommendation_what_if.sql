-- uses: campaign_master, executive_summary
WITH paused AS (
    SELECT *, if(underperforming_flags >= 2, 0, total_spend) AS remaining,
           channel = (SELECT best_channel FROM executive_summary) AS in_best,
           channel = (SELECT worst_channel FROM executive_summary) AS in_worst,
           campaign_type = (SELECT best_type FROM executive_summary) AS scaled
    FROM campaign_master
), pools AS (
    SELECT *, sum(if(in_worst, remaining, 0)) OVER ()::DOUBLE AS freed,
           sum(if(in_best AND NOT in_worst, remaining, 0)) OVER ()::DOUBLE AS receiving
    FROM paused
)
SELECT campaign_id, total_spend, total_revenue,
       CASE WHEN receiving > 0 AND in_worst THEN 0
            WHEN receiving > 0 AND in_best THEN remaining + freed * remaining / receiving
            ELSE remaining
       END * if(scaled, 1.2, 1) AS new_spend,
       total_revenue * new_spend / total_spend AS projected_revenue
FROM pools
