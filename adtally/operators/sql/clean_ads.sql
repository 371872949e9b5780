SELECT *
FROM (
    SELECT *, round_even(clicks / impressions * 10000, 0) / 10000 + 0 AS ctr
    FROM ad_performance
    WHERE impressions > 0 AND spend_usd > 0
)
WHERE ctr <= 0.5
