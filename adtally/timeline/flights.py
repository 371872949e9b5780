"""Campaign flight performance against plan: delivery gaps, budget pacing and payback."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.numeric import MONEY_TOTAL, clamp, or_zero, ratio, to_dollars


def _campaign_date_window() -> WindowSpec:
    return Window.partitionBy("campaign_id").orderBy("date")


def _cumulative_sum(value: Column | str) -> Column:
    return F.sum(value).over(
        _campaign_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def _prorated_budget(days: Column) -> Column:
    return ratio(F.col("budget_usd").cast("double") * days, "duration_days")


def delivery_gaps(master: DataFrame, delivery_days: DataFrame) -> DataFrame:
    """Find runs of consecutive flight days without ads, up to the latest date any campaign reported.

    Gaps are derived from adjacent delivery dates, so flights are never exploded into daily rows.
    """
    cutoff_date = delivery_days.agg(F.date_add(F.max("date"), 1)).scalar()
    effective_end = F.when(
        F.col("end_date") < cutoff_date, F.col("end_date")
    ).otherwise(cutoff_date)
    flights = master.filter("duration_days > 0").withColumn("due_until", effective_end)
    deliveries = delivery_days.select(
        F.col("campaign_id").alias("delivered_for"), "date"
    )
    join_condition = F.expr(
        "campaign_id = delivered_for AND date >= start_date AND date < due_until"
    )

    prev_date = F.lag("date").over(_campaign_date_window())
    next_date = F.lead("date").over(_campaign_date_window())
    preceding_gap = F.struct(
        F.coalesce(F.date_add(prev_date, 1), "start_date").alias("gap_start"),
        F.coalesce("date", "due_until").alias("resumed"),
    )
    trailing_gap = F.struct(
        F.when(next_date.isNull(), F.date_add("date", 1)).alias("gap_start"),
        F.col("due_until").alias("resumed"),
    )
    gap_days = F.datediff("resumed", "gap_start")
    return (
        flights.join(deliveries, join_condition, "left")
        .withColumn("gaps", F.array(preceding_gap, trailing_gap))
        .select("campaign_id", "budget_usd", "duration_days", F.inline("gaps"))
        .filter(gap_days > 0)
        .select(
            "campaign_id",
            "gap_start",
            F.date_sub("resumed", 1).alias("gap_end"),
            gap_days.alias("gap_days"),
            _prorated_budget(gap_days).alias("missed_budget"),
        )
    )


def budget_pacing(master: DataFrame, daily_ad_totals: DataFrame) -> DataFrame:
    """Compare cumulative spend with the linearly prorated budget on each day with ads."""
    elapsed_days = clamp(
        F.datediff("date", "start_date") + 1, 0, F.col("duration_days")
    )
    planned_to_date = _prorated_budget(elapsed_days)
    spend_to_date = to_dollars("spent_cents")
    return (
        daily_ad_totals.withColumn("spent_cents", _cumulative_sum("spend_cents"))
        .join(master.filter("duration_days > 0"), "campaign_id")
        .select(
            "campaign_id",
            "date",
            spend_to_date.alias("spend_to_date"),
            planned_to_date.alias("planned_to_date"),
            ratio(F.col("spent_cents") / 100, planned_to_date).alias("pace"),
            (F.col("budget_usd") - spend_to_date)
            .cast(MONEY_TOTAL)
            .alias("budget_left"),
        )
    )


def payback_dates(master: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Find each campaign's first and sustained break-even dates and its largest cumulative loss."""
    date, spend = F.col("date"), F.col("spend_cents")
    margin = F.col("revenue_cents") - spend
    balance = F.col("balance")
    cumulative_spend = F.col("spent")
    is_paid_back = (balance >= 0) & (cumulative_spend > 0)
    was_paid_back = (balance >= margin) & (cumulative_spend > spend)
    latest_payback = F.max(F.when(is_paid_back & ~was_paid_back, date))
    paybacks = (
        daily_totals.withColumns(
            {"balance": _cumulative_sum(margin), "spent": _cumulative_sum(spend)}
        )
        .groupBy("campaign_id")
        .agg(
            F.min(F.when(is_paid_back, date)).alias("first_payback"),
            F.when(F.max_by(is_paid_back, date), latest_payback).alias(
                "lasting_payback"
            ),
            F.min(balance).alias("lowest"),
            F.sum(margin).alias("final"),
        )
    )
    return master.join(paybacks, "campaign_id", "left").select(
        "campaign_id",
        "first_payback",
        "lasting_payback",
        to_dollars(F.greatest(-F.col("lowest"), F.lit(0))).alias("deepest_loss"),
        to_dollars(or_zero("final")).alias("final_balance"),
    )
