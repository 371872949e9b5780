"""Standardized labels and daily spend plans, derived from the campaigns table alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numeric import ratio
from adtally.functions.text import sentence

# The naming convention for ids: a prefix and a number of at least three digits.
ID_PREFIX = "CAMP_"
ID_DIGITS = 3

# The maximum number of digits guaranteed to fit in a bigint.
_MAX_DIGITS = 18


def campaign_labels(campaigns: DataFrame) -> DataFrame:
    """Extract the campaign number from each id and build the standardized id and name."""
    digits = F.regexp_extract("campaign_id", "[0-9]+", 0)
    number = F.when(F.length(digits).between(1, _MAX_DIGITS), digits).cast("bigint")
    number_str = F.col("campaign_number").cast("string")
    padded_number = F.lpad(
        number_str, F.greatest(F.length(number_str), F.lit(ID_DIGITS)), "0"
    )
    region = F.col("region")
    channel = F.col("channel")
    campaign_type = F.col("campaign_type")
    return campaigns.withColumn("campaign_number", number).select(
        "campaign_id",
        "campaign_number",
        sentence(ID_PREFIX, padded_number).alias("standard_id"),
        sentence(region, " ", channel, " ", campaign_type, " #", number_str).alias(
            "standard_name"
        ),
    )


def campaign_calendar(clean_campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign and flight day (end exclusive), with the budget split evenly."""
    flight_days = clean_campaigns.filter("duration_days > 0").select(
        "campaign_id",
        "start_date",
        ratio("budget_usd", "duration_days").alias("planned_spend"),
        F.explode(F.sequence(F.lit(1), "duration_days")).alias("day_number"),
    )
    date = F.date_add("start_date", F.col("day_number") - 1)
    return flight_days.select(
        "campaign_id", date.alias("date"), "day_number", "planned_spend"
    )
