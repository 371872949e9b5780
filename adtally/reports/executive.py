"""Executive KPIs, findings and budget recommendations, computed from the master."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.numeric import exact_ratio, ratio, sum_money, sum_where
from adtally.functions.text import format_dollars, format_fixed, sentence
from adtally.operators.classification import is_underperformer
from adtally.operators.kpis import exact_mean


def kpi_dashboard(master: DataFrame) -> DataFrame:
    """Return the eight dashboard KPIs as formatted strings. Undefined metrics are null."""
    spend = sum_money("total_spend")
    revenue = sum_money("total_revenue")
    metrics = {
        "Total Campaigns": F.count("*").cast("string"),
        "Total Spend ($)": format_dollars(spend),
        "Total Revenue ($)": format_dollars(revenue),
        "Overall ROAS": format_fixed(exact_ratio(revenue, spend), 2, suffix="x"),
        "Avg CTR": format_fixed(exact_mean("ctr", times=100), 2, suffix="%"),
        "Avg CVR": format_fixed(exact_mean("cvr", times=100), 2, suffix="%"),
        "Avg CPA ($)": format_fixed(exact_mean("cpa"), 0, prefix="$"),
        "Underperforming": sentence(
            F.count_if(is_underperformer()).cast("string"), " campaigns"
        ),
    }
    cards = [
        F.struct(
            F.lit(position).alias("display_order"),
            F.lit(metric).alias("metric"),
            value.alias("display_value"),
        )
        for position, (metric, value) in enumerate(metrics.items(), start=1)
    ]
    return master.agg(F.array(cards).alias("cards")).select(F.inline("cards"))


def _is_unprofitable(break_even: float) -> Column:
    return F.col("roas") < break_even


def wasted_spend(
    master: DataFrame, break_even: float = rules.BREAK_EVEN_ROAS
) -> DataFrame:
    """Return one row with the count and total spend (not net loss) of unprofitable campaigns."""
    return master.filter(_is_unprofitable(break_even)).agg(
        F.count("*").alias("losing_campaigns"),
        sum_money("total_spend").alias("total_waste"),
    )


def _aggregate_by_dimension(
    master: DataFrame, dimensions: list[str], *measures: Column
) -> DataFrame:
    id_cols = [name for name in master.columns if name not in dimensions]
    return (
        master.unpivot(id_cols, dimensions, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(exact_mean("roas").alias("mean_roas"), *measures)
    )


def _argmin_label(score: Column, dimension: str | None = None) -> Column:
    is_candidate = F.isnotnull("label") & score.isNotNull()
    if dimension:
        is_candidate &= F.col("dimension") == dimension
    return F.min(F.when(is_candidate, F.struct(score, "label")))["label"]


def best_worst_groups(master: DataFrame) -> DataFrame:
    """Return the channel, type and region labels with the highest and lowest mean ROAS.

    Ties are broken by label, in ascending code point order.
    """
    mean_roas = F.col("mean_roas")
    return (
        _aggregate_by_dimension(master, ["channel", "campaign_type", "region"])
        .groupBy("dimension")
        .agg(
            _argmin_label(-mean_roas).alias("best_label"),
            _argmin_label(mean_roas).alias("worst_label"),
        )
    )


def executive_summary(
    master: DataFrame, break_even: float = rules.BREAK_EVEN_ROAS
) -> DataFrame:
    """Compute best and worst channel, best type, underperformer count and wasted spend in one scan."""
    dimension_stats_df = _aggregate_by_dimension(
        master,
        ["channel", "campaign_type"],
        F.count_if(is_underperformer()).alias("underperformers"),
        sum_where(_is_unprofitable(break_even), "total_spend").alias("waste"),
    )
    mean_roas = F.col("mean_roas")
    is_channel_row = (
        F.col("dimension") == "channel"
    )  # Sum one dimension to avoid double counting.
    return dimension_stats_df.agg(
        _argmin_label(-mean_roas, "channel").alias("best_channel"),
        _argmin_label(mean_roas, "channel").alias("worst_channel"),
        _argmin_label(-mean_roas, "campaign_type").alias("best_type"),
        sum_where(is_channel_row, "underperformers").alias("underperf_n"),
        sum_money(F.when(is_channel_row, F.col("waste"))).alias("total_waste"),
    )


def recommendations(master: DataFrame) -> DataFrame:
    """Return the three budget recommendations as text.

    The estimated recovery is the spend of unprofitable campaigns, which may differ from the
    flagged campaigns.
    """
    best_channel = F.col("best_channel")
    worst_channel = F.col("worst_channel")
    flagged_count = F.col("underperf_n").cast("string")
    # Headline and detail of each recommendation, in priority order.
    messages = [
        (
            sentence(
                "Reallocate budget from ", worst_channel, " to ", best_channel, "."
            ),
            sentence(best_channel, " delivers highest ROAS consistently."),
        ),
        (
            sentence("Pause ", flagged_count, " flagged campaigns immediately."),
            sentence("Estimated spend recovery: ", format_dollars("total_waste")),
        ),
        (
            sentence("Scale ", F.col("best_type"), " campaigns."),
            sentence(f"Increase budget by {rules.SCALE_UP_PCT}%."),
        ),
    ]
    rows = [
        F.struct(
            F.lit(priority).alias("priority"),
            headline.alias("headline"),
            detail.alias("detail"),
        )
        for priority, (headline, detail) in enumerate(messages, start=1)
    ]
    return executive_summary(master).select(F.inline(F.array(rows)))


def recommendation_what_if(master: DataFrame) -> DataFrame:
    """Project each campaign's spend and revenue under the recommendations, at constant ROAS.

    Underperformers are paused, the worst channel's remaining spend is reallocated to the best
    channel pro rata by spend, and the best type is scaled up. Scans ``master`` three times.
    """
    summary = executive_summary(master).drop("underperf_n", "total_waste").first()
    is_best_channel = F.col("channel") == summary.best_channel
    is_worst_channel = F.col("channel") == summary.worst_channel
    active_spend = F.when(is_underperformer(), 0).otherwise(F.col("total_spend"))
    worst_spend, best_spend = master.agg(
        sum_where(is_worst_channel, active_spend),
        sum_where(is_best_channel, active_spend),
    ).first()

    new_spend = active_spend.cast("double")
    if best_spend and summary.best_channel != summary.worst_channel:
        scale_factor = float(1 + worst_spend / best_spend)
        new_spend *= (
            F.when(is_worst_channel, 0.0)
            .when(is_best_channel, scale_factor)
            .otherwise(1.0)
        )
    is_best_type = F.col("campaign_type") == summary.best_type
    new_spend *= F.when(is_best_type, 1 + rules.SCALE_UP_PCT / 100).otherwise(1.0)
    return master.select(
        "campaign_id",
        "total_spend",
        "total_revenue",
        new_spend.alias("new_spend"),
        ratio(F.col("total_revenue") * new_spend, "total_spend").alias(
            "projected_revenue"
        ),
    )
