-- uses: master_preview, kpi_dashboard, channel_comparison, type_efficiency, flag_distribution
-- uses: tier_distribution, worst_underperformers, spend_vs_revenue, breakeven_lines, roas_pivot
-- uses: monthly_totals, executive_summary, recommendations
SELECT report, row_count,
       if(report IN ('kpi_dashboard', 'recommendations'), NULL, coalesce(total, 0))::DOUBLE
           AS control_total
FROM (
    SELECT 'master_preview', count(*), sum(total_spend) FROM master_preview
    UNION ALL SELECT 'kpi_dashboard', count(*), NULL FROM kpi_dashboard
    UNION ALL SELECT 'channel_comparison', count(*), sum(total_spend) FROM channel_comparison
    UNION ALL SELECT 'type_efficiency', count(*), sum(total_rev) FROM type_efficiency
    UNION ALL SELECT 'flag_distribution', count(*), sum(campaigns) FROM flag_distribution
    UNION ALL SELECT 'tier_distribution', count(*), sum(campaigns) FROM tier_distribution
    UNION ALL SELECT 'worst_underperformers', count(*), sum(roas) FROM worst_underperformers
    UNION ALL SELECT 'spend_vs_revenue', count(*), sum(total_spend) FROM spend_vs_revenue
    UNION ALL SELECT 'breakeven_lines', count(*), sum(revenue_end) FROM breakeven_lines
    UNION ALL SELECT 'roas_pivot', count(*), sum(avg_roas) FROM roas_pivot
    UNION ALL SELECT 'monthly_totals', count(*), sum(revenue) FROM monthly_totals
    UNION ALL SELECT 'executive_summary', count(*), sum(total_waste) FROM executive_summary
    UNION ALL SELECT 'recommendations', count(*), NULL FROM recommendations
) AS saved (report, row_count, total)
