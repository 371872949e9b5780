-- uses: campaign_daily_kpis
SELECT campaign_id, today.date, today.spend, today.revenue,
       sum(past.spend * pow(0.5, 1 + (today.date - past.date))) AS effective_spend,
       if(effective_spend >= 0.001, today.revenue / effective_spend, NULL) AS carryover_roas
FROM campaign_daily_kpis AS today JOIN campaign_daily_kpis AS past USING (campaign_id)
WHERE past.date <= today.date
GROUP BY campaign_id, today.date, today.spend, today.revenue
