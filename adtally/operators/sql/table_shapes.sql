WITH sizes AS (
    SELECT 'campaigns' AS table_name, count(*) AS row_count FROM campaigns
    UNION ALL SELECT 'ad_performance', count(*) FROM ad_performance
    UNION ALL SELECT 'daily_conversions', count(*) FROM daily_conversions
    UNION ALL SELECT 'audience_segments', count(*) FROM audience_segments
    UNION ALL SELECT 'campaign_edits', count(*) FROM campaign_edits
    UNION ALL SELECT 'ad_restatements', count(*) FROM ad_restatements
    UNION ALL SELECT 'export_lines', count(*) FROM export_lines
)
SELECT table_name, row_count, count(*)::INT AS column_count,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
