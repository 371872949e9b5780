-- uses: unambiguous_campaigns
SELECT * EXCLUDE (duration_days), 'kept' AS outcome, NULL::BIGINT AS last_edit_id
FROM unambiguous_campaigns ANTI JOIN campaign_edits USING (campaign_id)
UNION ALL
SELECT * EXCLUDE (edit_id, edited_at, is_deleted),
       if(campaign_id IN (SELECT campaign_id FROM unambiguous_campaigns), 'updated', 'inserted'),
       edit_id
FROM (SELECT DISTINCT ON (campaign_id) * FROM campaign_edits ORDER BY edited_at DESC, edit_id DESC)
WHERE NOT is_deleted AND budget_usd > 0
