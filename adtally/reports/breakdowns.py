"""Breakdowns of the master by multiple dimensions and by audience segment."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.dates import month_label, month_start
from adtally.functions.numeric import ratio, sum_money, sums, to_cents, to_dollars
from adtally.operators.classification import is_underperformer

CUBE_DIMENSIONS = ("channel", "campaign_type", "region", "month")


def kpi_cube(master: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of channel, type, region and start month.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, from 8 for channel down to 1 for month.
    Rows are pre-aggregated at the finest grain, so the 16x cube expansion applies only to aggregates.
    """
    preaggregated_df = (
        master.withColumn("month", month_label("start_date"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("campaigns"),
            F.count_if(is_underperformer()).alias("underperformers"),
            *sums("total_spend", "total_revenue"),
        )
    )
    cube_df = preaggregated_df.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sums("campaigns", "underperformers"),
        sum_money("total_spend").alias("spend"),
        sum_money("total_revenue").alias("revenue"),
    )
    return cube_df.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "campaigns",
        "underperformers",
        "spend",
        "revenue",
        ratio("revenue", "spend").alias("roas"),
    )


def roas_consistency(master: DataFrame, min_roas: float = rules.MIN_ROAS) -> DataFrame:
    """Classify each channel and type by whether it meets ``min_roas`` in all, some or no start months."""
    spend = sum_money("total_spend")
    revenue = sum_money("total_revenue")
    monthly_df = (
        master.dropna(subset=["channel", "campaign_type", "start_date"])
        .groupBy("channel", "campaign_type", month_start("start_date"))
        .agg(
            ratio(revenue, spend).alias("roas"),
            (revenue >= spend * Decimal(str(min_roas))).alias("is_good"),
        )
    )
    consistency_label = (
        F.when(F.bool_and("is_good"), "always")
        .when(F.bool_or("is_good"), "mixed")
        .otherwise("never")
    )
    return monthly_df.groupBy("channel", "campaign_type").agg(
        F.count("*").cast("int").alias("months"),
        F.count_if("is_good").cast("int").alias("good_months"),
        F.min("roas").alias("lowest_roas"),
        F.median("roas").alias("median_roas"),
        F.max("roas").alias("highest_roas"),
        consistency_label.alias("verdict"),
    )


def segment_shares(segments: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row per campaign and funded segment, with the master columns and a ``share``.

    ``share`` is the segment's fraction of the campaign's total targeted spend.
    """
    segment_spend_df = (
        segments.filter(
            "campaign_id IS NOT NULL AND segment IS NOT NULL AND targeted_spend > 0"
        )
        .groupBy("campaign_id", "segment")
        .agg(F.sum(to_cents("targeted_spend")).alias("targeted_cents"))
    )
    campaign_totals_df = segment_spend_df.groupBy("campaign_id").agg(
        F.sum("targeted_cents").alias("all_cents")
    )
    return (
        segment_spend_df.join(
            master.join(campaign_totals_df, "campaign_id"), "campaign_id"
        )
        .withColumn("share", ratio("targeted_cents", "all_cents"))
        .drop("all_cents")
    )


def segment_performance(segments: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate performance by segment, allocating each campaign's spend and revenue by share."""
    share = F.col("share")
    return (
        segment_shares(segments, master)
        .groupBy("segment")
        .agg(
            F.count("*").alias("campaigns"),
            F.count_if(is_underperformer()).alias("underperformers"),
            to_dollars(F.sum("targeted_cents")).alias("targeted_spend"),
            F.sum(share * F.col("total_spend")).alias("allocated_spend"),
            F.sum(share * F.col("total_revenue")).alias("allocated_revenue"),
        )
        .withColumn("roas", ratio("allocated_revenue", "allocated_spend"))
    )
