-- uses: campaign_master
SELECT campaign_id, campaign_name, channel, budget_usd,
       round(total_spend)::BIGINT AS actual_spend,
       round((100 * total_spend::DOUBLE / budget_usd)::DECIMAL(30, 10), 1)::DOUBLE
           AS budget_utilization_pct,
       round(total_revenue)::BIGINT AS revenue,
       roas, performance_tier,
       (SELECT round(sum(peer.total_spend))::BIGINT
        FROM campaign_master AS peer
        WHERE peer.channel IS NOT DISTINCT FROM own.channel AND peer.roas >= own.roas
       ) AS cumulative_spend_by_channel
FROM campaign_master AS own
