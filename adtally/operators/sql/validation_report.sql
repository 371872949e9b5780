-- uses: campaign_kpis
SELECT check_name, violations, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT count(*) FILTER (coalesce(total_spend, -1) < 0) AS "No negative spend",
           count(*) FILTER (coalesce(total_revenue, -1) < 0) AS "No negative revenue",
           count(*) FILTER (ctr < 0 OR ctr > 1) AS "CTR between 0 and 1",
           count(*) FILTER (cvr < 0 OR cvr > 1) AS "CVR between 0 and 1",
           count(*) FILTER (copy_no > 1) AS "No duplicate campaigns",
           count(*) FILTER (typeof(roas) <> 'DOUBLE') AS "ROAS is numeric"
    FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id) AS copy_no FROM campaign_kpis)
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
