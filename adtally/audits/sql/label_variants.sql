WITH written AS (
    SELECT 'channel' AS dimension, channel AS label FROM campaigns
    UNION ALL SELECT 'campaign_type', campaign_type FROM campaigns
    UNION ALL SELECT 'region', region FROM campaigns
    UNION ALL SELECT 'segment', segment FROM audience_segments
)
SELECT dimension, label, count(*) AS row_count,
       first_value(label) OVER (variants ORDER BY count(*) DESC, label) AS usual_label,
       (count(*) OVER variants)::INT AS spellings
FROM written
WHERE label IS NOT NULL
GROUP BY dimension, label
WINDOW variants AS (
    PARTITION BY dimension, lower(trim(regexp_replace(label, '[ \t]+', ' ', 'g'), ' '))
)
