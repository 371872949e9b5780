-- uses: totals_as_of, unambiguous_campaigns, campaign_daily_kpis, campaign_master
WITH reviews AS (
    SELECT campaign_id, cutoff::DATE AS paused_on, start_date, end_date, roas AS roas_at_pause,
           (ctr < round(quantile_cont(ctr, 0.25) OVER peers, 6))::INT
               + coalesce(cvr < round(quantile_cont(cvr, 0.25) OVER peers, 6), false)::INT
               + (roas < 1.5)::INT AS flags_at_pause
    FROM totals_as_of JOIN unambiguous_campaigns USING (campaign_id)
    WHERE period = 'week'
    WINDOW peers AS (PARTITION BY cutoff)
), pauses AS (
    SELECT DISTINCT ON (campaign_id) * FROM reviews
    WHERE flags_at_pause >= 2 AND paused_on >= start_date AND paused_on < end_date
    ORDER BY paused_on
)
SELECT campaign_id, paused_on, flags_at_pause, roas_at_pause,
       sum(if(date >= paused_on, spend, 0))::DECIMAL(22, 2) AS spend_saved,
       sum(if(date >= paused_on, revenue, 0))::DECIMAL(22, 2) AS revenue_lost,
       sum(if(date >= paused_on, spend - revenue, 0))::DECIMAL(22, 2) AS net_gain,
       underperforming_flags AS final_flags
FROM pauses
LEFT JOIN campaign_daily_kpis USING (campaign_id)
LEFT JOIN campaign_master USING (campaign_id)
GROUP BY ALL
