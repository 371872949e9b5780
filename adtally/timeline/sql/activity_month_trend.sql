-- uses: campaign_master, campaign_daily_kpis
WITH totals AS (
    SELECT channel, date_trunc('month', date) AS first_day,
           count(DISTINCT campaign_id) FILTER (spend > 0) AS active_campaigns,
           sum(spend)::DECIMAL(22, 2) AS spend, sum(revenue)::DECIMAL(22, 2) AS revenue
    FROM campaign_daily_kpis JOIN campaign_master USING (campaign_id)
    GROUP BY ALL
)
SELECT this.channel, strftime(this.first_day, '%Y-%m') AS month, this.active_campaigns,
       this.spend, this.revenue, this.revenue::DOUBLE / nullif(this.spend, 0) AS roas,
       100 * (this.revenue - mom.revenue)::DOUBLE / nullif(mom.revenue, 0) AS mom_change_pct,
       100 * (this.revenue - yoy.revenue)::DOUBLE / nullif(yoy.revenue, 0) AS yoy_change_pct
FROM totals AS this
LEFT JOIN totals AS mom ON mom.channel IS NOT DISTINCT FROM this.channel
                       AND mom.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN totals AS yoy ON yoy.channel IS NOT DISTINCT FROM this.channel
                       AND yoy.first_day = this.first_day - INTERVAL 1 YEAR
