"""The eight standard performance reports.

Each report takes the master or the typed reporting table. Arithmetic is exact, and only final
values are rounded, half away from zero. Null grouping keys form their own group and, as in
PostgreSQL, null sorts as the largest value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.dates import month_label
from adtally.functions.numeric import exact_ratio, round_exact
from adtally.operators.classification import (
    is_underperformer,
    recommended_action,
    with_thresholds,
)
from adtally.operators.joins import join_null_safe
from adtally.operators.kpis import exact_mean

# Maps the five main channels to their column names in the type-by-channel matrix.
MATRIX_COLUMNS = {
    "Email": "email_roas",
    "Paid Search": "paid_search_roas",
    "Social Media": "social_roas",
    "Display": "display_roas",
    "Referral": "referral_roas",
}


def _rounded_totals() -> list[Column]:
    return [
        round_exact(F.sum(name)).alias(name)
        for name in ("total_spend", "total_revenue")
    ]


def _pooled_roas() -> Column:
    return exact_ratio(F.sum("total_revenue"), F.sum("total_spend"))


def _mean_percent(rate_col: str) -> Column:
    return round_exact(exact_mean(rate_col, times=100), 2).alias(f"avg_{rate_col}_pct")


def _mean_cpa() -> Column:
    return round_exact(exact_mean("cpa")).alias("avg_cpa")


def _to_percent(rate_col: str) -> Column:
    # A scale of 6 exactly represents a rate, or a quartile interpolated between two rates.
    return round_exact(F.col(rate_col).cast("decimal(18,6)") * 100, 2)


def _roas_as_double() -> Column:
    return F.col("roas").cast("double").alias("roas")


def kpi_summary(master: DataFrame) -> DataFrame:
    """Return one row of totals and mean rates. The underperformer count is null if there are none."""
    return master.agg(
        F.count("*").alias("total_campaigns"),
        *_rounded_totals(),
        round_exact(_pooled_roas(), 2).alias("overall_roas"),
        _mean_percent("ctr"),
        _mean_percent("cvr"),
        _mean_cpa(),
        F.sum(F.when(is_underperformer(), 1)).alias("underperforming_campaigns"),
    )


def channel_ranking(master: DataFrame) -> DataFrame:
    """Rank channels by pooled ROAS and by mean CTR, using unrounded values."""
    channels_df = master.groupBy("channel").agg(
        F.count("*").alias("campaigns"),
        *_rounded_totals(),
        round_exact(_pooled_roas(), 2).alias("roas"),
        _mean_percent("ctr"),
        _mean_percent("cvr"),
        _mean_cpa(),
        _pooled_roas().alias("exact_roas"),
        exact_mean("ctr", times=100).alias("exact_ctr"),
    )
    rank_cols = {
        f"{kpi}_rank": F.rank().over(Window.orderBy(F.desc_nulls_first(f"exact_{kpi}")))
        for kpi in ("roas", "ctr")
    }
    ranked_df = channels_df.withColumns(rank_cols).drop("exact_roas", "exact_ctr")
    return ranked_df.orderBy("roas_rank", F.asc_nulls_last("channel"))


def underperformer_actions(master: DataFrame) -> DataFrame:
    """List underperformers with the KPI thresholds, spend at risk and recommended action."""
    return (
        with_thresholds(master)
        .filter(is_underperformer())
        .select(
            "campaign_id",
            "channel",
            "campaign_type",
            "region",
            _to_percent("ctr").alias("ctr_pct"),
            _to_percent("ctr_p25").alias("ctr_threshold_pct"),
            _to_percent("cvr").alias("cvr_pct"),
            _to_percent("cvr_p25").alias("cvr_threshold_pct"),
            _roas_as_double(),
            "underperforming_flags",
            "performance_tier",
            round_exact("total_spend").alias("spend_at_risk"),
            recommended_action().alias("recommended_action"),
        )
        .orderBy(
            F.desc("underperforming_flags"), F.asc_nulls_last("roas"), "campaign_id"
        )
    )


def type_channel_matrix(
    master: DataFrame, columns: Mapping[str, str] = MATRIX_COLUMNS
) -> DataFrame:
    """Compute each campaign type's mean ROAS per main channel and across all channels."""
    channel_aggs = (
        round_exact(exact_mean("roas", where=F.col("channel") == channel), 2).alias(
            name
        )
        for channel, name in columns.items()
    )
    return (
        master.groupBy("campaign_type")
        .agg(
            *channel_aggs, round_exact(exact_mean("roas"), 2).alias("overall_avg_roas")
        )
        .orderBy(
            F.desc_nulls_first("overall_avg_roas"), F.asc_nulls_last("campaign_type")
        )
    )


def budget_utilization(master: DataFrame) -> DataFrame:
    """Compute each campaign's budget utilization and cumulative channel spend by descending ROAS.

    Campaigns with equal ROAS share a running total, so the window runs over one pre-aggregated row
    per channel and two-decimal ROAS rather than over every campaign. Scans ``master`` twice.
    """
    channel_window = Window.partitionBy("channel").orderBy(F.desc_nulls_first("roas"))
    running_spend_df = (
        master.groupBy("channel", "roas")
        .agg(F.sum("total_spend").alias("step"))
        .select(
            "channel", "roas", F.sum("step").over(channel_window).alias("running_spend")
        )
    )
    utilization_pct = exact_ratio(F.col("total_spend") * 100, "budget_usd")
    return (
        join_null_safe(master, running_spend_df, ["channel", "roas"])
        .select(
            "campaign_id",
            "campaign_name",
            "channel",
            "budget_usd",
            round_exact("total_spend").alias("actual_spend"),
            round_exact(utilization_pct, 1).alias("budget_utilization_pct"),
            round_exact("total_revenue").alias("revenue"),
            _roas_as_double(),
            "performance_tier",
            round_exact("running_spend").alias("cumulative_spend_by_channel"),
        )
        .orderBy(F.desc_nulls_first("budget_utilization_pct"), "campaign_id")
    )


def monthly_trend(master: DataFrame) -> DataFrame:
    """Aggregate lifetime totals by start month, with the revenue change from the previous row."""
    monthly_df = master.groupBy(month_label("start_date").alias("month")).agg(
        F.count("*").alias("campaigns_started"),
        *_rounded_totals(),
        round_exact(_pooled_roas(), 2).alias("monthly_roas"),
        _mean_percent("ctr"),
        F.sum("total_revenue").alias("exact_revenue"),
    )
    prev_revenue = F.lag("exact_revenue").over(
        Window.orderBy(F.asc_nulls_last("month"))
    )
    revenue_delta = F.col("exact_revenue") - prev_revenue
    return (
        monthly_df.withColumns(
            {
                "mom_revenue_delta": round_exact(revenue_delta),
                "mom_change_pct": round_exact(
                    exact_ratio(revenue_delta * 100, prev_revenue), 1
                ),
            }
        )
        .drop("exact_revenue")
        .orderBy(F.asc_nulls_last("month"))
    )


def top_campaigns(
    master: DataFrame, length: int = rules.DEFAULT_TOP_N, tiles: int = 4
) -> DataFrame:
    """Return the top ``length`` campaigns by ROAS, each with its quartile among all campaigns.

    With at least ``length * tiles`` campaigns, every returned row falls in the first tile. Applying
    ``ntile`` to only that many top rows therefore gives the same result and avoids a global sort.
    """
    sort_keys = (F.desc_nulls_first("roas"), "campaign_id")
    candidates_df = master.orderBy(*sort_keys).limit(length * tiles)
    return (
        candidates_df.select(
            "campaign_id",
            "channel",
            "campaign_type",
            "region",
            round_exact("total_spend").alias("spend"),
            round_exact("total_revenue").alias("revenue"),
            _roas_as_double(),
            _to_percent("ctr").alias("ctr_pct"),
            _to_percent("cvr").alias("cvr_pct"),
            round_exact("cpa").alias("cpa"),
            "performance_tier",
            F.ntile(tiles).over(Window.orderBy(*sort_keys)).alias("roas_quartile"),
        )
        .orderBy(*sort_keys)
        .limit(length)
    )


def region_channel_share(master: DataFrame) -> DataFrame:
    """Compute each channel's share of spend and mean ROAS within each region."""
    markets_df = master.groupBy("region", "channel").agg(
        F.count("*").alias("campaigns"),
        *_rounded_totals(),
        round_exact(exact_mean("roas"), 2).alias("avg_roas"),
        F.sum("total_spend").alias("exact_spend"),
    )
    region_spend = F.sum("exact_spend").over(Window.partitionBy("region"))
    share_pct = exact_ratio(F.col("exact_spend") * 100, region_spend)
    return (
        markets_df.withColumn("pct_of_region_spend", round_exact(share_pct, 1))
        .drop("exact_spend")
        .orderBy(
            F.asc_nulls_last("region"),
            F.desc("total_spend"),
            F.asc_nulls_last("channel"),
        )
    )
