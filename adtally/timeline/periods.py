"""Weekly and monthly analyses of the master table's campaigns, bucketed by activity date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import DAYS_PER_WEEK, month_label, month_start, week_start
from adtally.functions.numeric import or_zero, ratio, sums, to_dollars
from adtally.operators.classification import (
    count_flags,
    flag_columns,
    is_underperformer,
    rate_thresholds,
)
from adtally.operators.kpis import with_period_kpis
from adtally.operators.rollup import METRIC_COLUMNS
from adtally.sources.scratch import materialize

_MONEY_COLUMNS = ("spend_cents", "revenue_cents")


def _aggregate_by_period(activity: DataFrame, period: Column) -> DataFrame:
    dated_activity = activity.filter("date IS NOT NULL")
    return dated_activity.groupBy("campaign_id", period.alias("period")).agg(
        *sums(*METRIC_COLUMNS)
    )


def activity_month_trend(master: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate by channel and month, with month-over-month and year-over-year revenue change."""
    month_window = Window.partitionBy("channel").orderBy(
        F.year("period") * 12 + F.month("period")
    )

    def revenue_change_pct(lag_months: int) -> Column:
        prior_revenue = F.sum("revenue_cents").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(F.col("revenue_cents") - prior_revenue, prior_revenue) * 100

    return (
        _aggregate_by_period(activity, month_start("date"))
        .join(master.select("campaign_id", "channel"), "campaign_id")
        .groupBy("channel", "period")
        .agg(
            F.count_if(F.col("spend_cents") > 0).alias("active_campaigns"),
            *sums(*_MONEY_COLUMNS)
        )
        .select(
            "channel",
            month_label("period").alias("month"),
            "active_campaigns",
            to_dollars("spend_cents").alias("spend"),
            to_dollars("revenue_cents").alias("revenue"),
            ratio("revenue_cents", "spend_cents").alias("roas"),
            revenue_change_pct(1).alias("mom_change_pct"),
            revenue_change_pct(12).alias("yoy_change_pct"),
        )
    )


def cohort_roas_curve(master: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Compute cumulative ROAS per start-month cohort, by weeks since each campaign's launch."""
    week_number = F.floor(F.datediff("date", "start_date") / DAYS_PER_WEEK).cast("int")
    campaign_cohorts = master.select(
        "campaign_id", "start_date", month_start("start_date").alias("cohort")
    )
    cohort_window = Window.partitionBy("cohort").orderBy("week_number")
    cumulative_roas = ratio(
        F.sum("revenue_cents").over(cohort_window),
        F.sum("spend_cents").over(cohort_window),
    )
    return (
        daily_totals.join(campaign_cohorts, "campaign_id")
        .filter("date >= start_date")
        .groupBy("campaign_id", "cohort", week_number.alias("week_number"))
        .agg(*sums(*_MONEY_COLUMNS))
        .groupBy("cohort", "week_number")
        .agg(F.count("*").alias("campaigns"), *sums(*_MONEY_COLUMNS))
        .select(
            month_label("cohort").alias("start_month"),
            "week_number",
            "campaigns",
            to_dollars("spend_cents").alias("spend"),
            to_dollars("revenue_cents").alias("revenue"),
            cumulative_roas.alias("cumulative_roas"),
        )
    )


def weekly_flags(master: DataFrame, activity: DataFrame) -> DataFrame:
    """Flag each campaign-week with spend as ``is_weak`` if it underperforms that week's quartiles."""
    active_weeks = _aggregate_by_period(activity, week_start("date")).filter(
        "spend_cents > 0"
    )
    weekly_kpis = materialize(
        with_period_kpis(active_weeks, "ctr", "cvr", "roas")
        .join(master.select("campaign_id"), "campaign_id")
        .select("campaign_id", F.col("period").alias("week"), "ctr", "cvr", "roas")
    )
    # One row per calendar week, so small enough to broadcast at any data size.
    thresholds = F.broadcast(rate_thresholds(weekly_kpis, "week"))
    flagged_weeks = weekly_kpis.join(thresholds, "week").withColumn(
        "flags", count_flags(flag_columns())
    )
    return flagged_weeks.select(
        "campaign_id", "week", is_underperformer("flags").alias("is_weak")
    )


def weekly_flag_streaks(master: DataFrame, activity: DataFrame) -> DataFrame:
    """Count each campaign's underperforming weeks and find the longest streak (earliest on ties)."""
    is_weak, week = F.col("is_weak"), F.col("week")
    week_window = Window.partitionBy("campaign_id").orderBy(week)
    continues_streak = (
        F.lag(F.when(is_weak, week)).over(week_window).eqNullSafe(week - DAYS_PER_WEEK)
    )
    streak_start = F.when(
        is_weak, F.max(F.when(~F.col("continues"), week)).over(week_window)
    )
    streak_length = (F.datediff(week, "run_start") / DAYS_PER_WEEK + 1).cast("int")
    return (
        weekly_flags(master, activity)
        .withColumn("continues", continues_streak)
        .withColumn("run_start", streak_start)
        .groupBy("campaign_id")
        .agg(
            F.count("*").cast("int").alias("active_weeks"),
            F.count_if(is_weak).cast("int").alias("weak_weeks"),
            or_zero(F.max(streak_length)).alias("longest_streak"),
            F.max_by("run_start", F.struct(streak_length, -F.unix_date(week))).alias(
                "streak_start"
            ),
        )
    )
