-- uses: screened_campaigns
SELECT *,
       flag_low_ctr::INT + flag_low_cvr::INT + flag_low_roas::INT AS underperforming_flags,
       CASE WHEN roas <= 0.5 THEN 'Poor'
            WHEN roas <= 1.5 THEN 'Below Average'
            WHEN roas <= 3 THEN 'Good'
            ELSE 'Excellent'
       END AS performance_tier
FROM (
    -- Rounding the quartile to its six places removes the noise of interpolating in doubles.
    SELECT * EXCLUDE (reason),
           coalesce(ctr < round(quantile_cont(ctr, 0.25) OVER (), 6), false) AS flag_low_ctr,
           coalesce(cvr < round(quantile_cont(cvr, 0.25) OVER (), 6), false) AS flag_low_cvr,
           roas < 1.5 AS flag_low_roas
    FROM screened_campaigns
    WHERE reason IS NULL
)
