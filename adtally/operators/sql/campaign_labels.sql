SELECT campaign_id, campaign_number,
       printf('CAMP_%03d', campaign_number) AS standard_id,
       region || ' ' || channel || ' ' || campaign_type || ' #' || campaign_number AS standard_name
FROM (
    SELECT *, try_cast(regexp_extract(campaign_id, '^[^0-9]*([0-9]{1,18})([^0-9]|$)', 1) AS BIGINT)
              AS campaign_number
    FROM campaigns
)
