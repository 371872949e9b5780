-- uses: unambiguous_campaigns
WITH happenings AS (
    SELECT campaign_id, edited_at AS valid_from,
           CASE WHEN is_deleted IS NOT TRUE THEN struct_pack(
               campaign_name, channel, campaign_type, region, start_date, end_date, budget_usd
           ) END AS state
    FROM (
        SELECT * FROM unambiguous_campaigns
        UNION ALL BY NAME
        (SELECT DISTINCT ON (campaign_id, edited_at) * FROM campaign_edits ORDER BY edit_id DESC)
    )
), changes AS (
    SELECT * FROM happenings
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY campaign_id ORDER BY valid_from NULLS FIRST)
), spans AS (
    SELECT *, (count(state) OVER in_order)::INT AS version_no,
           lead(valid_from) OVER in_order AS valid_to
    FROM changes
    WINDOW in_order AS (PARTITION BY campaign_id ORDER BY valid_from NULLS FIRST)
)
SELECT campaign_id, state.*, version_no, valid_from, valid_to FROM spans WHERE state IS NOT NULL
