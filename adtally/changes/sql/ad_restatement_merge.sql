SELECT *, NULL::BIGINT AS restatement_id
FROM ad_performance ANTI JOIN ad_restatements USING (campaign_id, date)
UNION ALL (
    SELECT DISTINCT ON (campaign_id, date)
           campaign_id, date, impressions, clicks, spend_usd, restated_at, restatement_id
    FROM ad_restatements
    ORDER BY restated_at DESC, restatement_id DESC
)
