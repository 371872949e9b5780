-- uses: campaign_master, campaign_daily_kpis
SELECT channel, count(DISTINCT campaign_id) AS campaigns, count(*) AS campaign_days,
       if(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM (
    SELECT channel, campaign_id, spend <> max(spend) OVER own AS varies,
           ln(spend) - avg(ln(spend)) OVER own AS x,
           ln(revenue) - avg(ln(revenue)) OVER own AS y
    FROM campaign_daily_kpis JOIN campaign_master USING (campaign_id)
    WHERE spend > 0 AND revenue > 0
    WINDOW own AS (PARTITION BY campaign_id)
)
GROUP BY channel
