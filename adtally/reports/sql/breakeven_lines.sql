-- uses: campaign_master
SELECT line_name, slope::DOUBLE AS roas,
       (SELECT max(greatest(total_spend, total_revenue))::DOUBLE FROM campaign_master) AS spend_end,
       (SELECT max(greatest(total_spend, total_revenue))::DOUBLE FROM campaign_master) * slope
           AS revenue_end
FROM (VALUES ('break_even', 1), ('threshold', 1.5)) AS guides (line_name, slope)
