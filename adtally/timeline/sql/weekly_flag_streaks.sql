-- uses: campaign_master, campaign_daily_kpis
WITH rates AS (
    -- In units of the last published digit, so that the quartiles are exact.
    SELECT campaign_id, date_trunc('week', date)::DATE AS monday,
           round_even(sum(clicks) / sum(impressions) * 10000, 0) AS ctr,
           round_even(sum(conversions) / nullif(sum(clicks), 0) * 10000, 0) AS cvr,
           round_even(sum(revenue)::DOUBLE / sum(spend)::DOUBLE * 100, 0) AS roas
    FROM campaign_daily_kpis SEMI JOIN campaign_master USING (campaign_id)
    GROUP BY campaign_id, monday
    HAVING sum(spend) > 0
), judged AS (
    SELECT campaign_id, monday,
           if(ctr < quantile_cont(ctr, 0.25) OVER same_week, 1, 0)
               + if(cvr < quantile_cont(cvr, 0.25) OVER same_week, 1, 0)
               + if(roas < 150, 1, 0) >= 2 AS weak
    FROM rates
    WINDOW same_week AS (PARTITION BY monday)
), longest AS (
    SELECT campaign_id, count(*)::INT AS run_length, min(monday) AS streak_start
    FROM (
        SELECT *,
               monday - 7 * row_number() OVER (PARTITION BY campaign_id ORDER BY monday)::INT AS run
        FROM judged
        WHERE weak
    )
    GROUP BY campaign_id, run
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY run_length DESC, streak_start) = 1
)
SELECT campaign_id, count(*)::INT AS active_weeks, count(*) FILTER (weak)::INT AS weak_weeks,
       coalesce(run_length, 0) AS longest_streak, streak_start
FROM judged LEFT JOIN longest USING (campaign_id)
GROUP BY ALL
