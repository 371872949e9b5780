-- uses: campaign_master
SELECT campaign_id, roas,
       row_number() OVER best_first AS roas_position,
       rank() OVER (ORDER BY roas DESC) AS roas_rank,
       (ntile(4) OVER best_first)::INT AS roas_quartile
FROM campaign_master
WINDOW best_first AS (ORDER BY roas DESC, campaign_id)
