-- uses: campaign_master
SELECT campaign_id, row_number() OVER so_far AS revenue_position, total_revenue,
       (sum(total_revenue) OVER so_far)::DECIMAL(22, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
       (sum(total_spend) OVER so_far)::DOUBLE / sum(total_spend) OVER () AS spend_share
FROM campaign_master
WINDOW so_far AS (ORDER BY total_revenue DESC, campaign_id)
