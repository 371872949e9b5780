-- uses: master_groups
-- Each quotient is scaled to its last digit and cleared of noise, so that a tie goes to even.
SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS display_order,
       unnest(['Total Campaigns', 'Total Spend ($)', 'Total Revenue ($)', 'Overall ROAS',
               'Avg CTR', 'Avg CVR', 'Avg CPA ($)', 'Underperforming']) AS metric,
       unnest([
           campaigns::VARCHAR,
           format('${:,.0f}', coalesce(spend, 0)::DOUBLE),
           format('${:,.0f}', coalesce(revenue, 0)::DOUBLE),
           format('{:.2f}x', round_even(round(pooled_roas * 100, 9), 0) / 100),
           format('{:.2f}%', round_even(round(mean_ctr * 10000, 9), 0) / 100),
           format('{:.2f}%', round_even(round(mean_cvr * 10000, 9), 0) / 100),
           format('${:.0f}', round(mean_cpa, 9)),
           underperformers || ' campaigns'
       ]) AS display_value
FROM master_groups
WHERE grain = 'all'
