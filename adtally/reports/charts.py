"""Source tables for the analysis charts and summaries.

Each report takes the master. Unlike the performance reports, these exclude campaigns with a null
grouping key and use NumPy-style rounding, so the results match those of a pandas notebook.
"""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.dates import month_label
from adtally.functions.numeric import exact_ratio, or_zero, round_float, sum_money
from adtally.operators.classification import is_underperformer
from adtally.operators.kpis import rounded_mean

# Bubble area per unit of ROAS in the spend vs. revenue chart.
BUBBLE_SCALE = 40

# Maximum number of campaign types in a heat map, since the full list is sent to every task.
MAX_HEAT_MAP_TYPES = 10_000

# Reference lines in the spend vs. revenue chart, mapped to their ROAS.
GUIDE_LINES = {"break_even": rules.BREAK_EVEN_ROAS, "threshold": rules.MIN_ROAS}


def _mean_columns(*kpis: str, places: int = 3) -> list[Column]:
    return [rounded_mean(kpi, places).alias(f"avg_{kpi}") for kpi in kpis]


def _pooled_roas() -> Column:
    roas_expr = "try_divide(double(sum(total_revenue)), double(sum(total_spend)))"
    return round_float(roas_expr, rules.KPI_DECIMAL_PLACES["roas"]).alias("roas")


def master_preview(master: DataFrame, length: int = 5) -> DataFrame:
    """Return the first ``length`` rows of the master, ordered by campaign ID."""
    return master.orderBy("campaign_id").limit(length)


def channel_comparison(master: DataFrame) -> DataFrame:
    """Compare channels by mean CTR, mean CVR, and both mean and pooled ROAS."""
    return (
        master.where("channel IS NOT NULL")
        .groupBy("channel")
        .agg(
            F.count("*").alias("campaigns"),
            sum_money("total_spend").alias("total_spend"),
            sum_money("total_revenue").alias("total_rev"),
            *_mean_columns("ctr", "cvr", "roas"),
            _pooled_roas(),
        )
    )


def type_efficiency(master: DataFrame) -> DataFrame:
    """Compare campaign types by mean ROAS, CVR and CPA, lowest ROAS first."""
    return (
        master.where("campaign_type IS NOT NULL")
        .groupBy("campaign_type")
        .agg(
            *_mean_columns("roas", "cvr", "cpa"),
            sum_money("total_revenue").alias("total_rev"),
        )
        .orderBy(F.asc_nulls_last("avg_roas"), "campaign_type")
    )


def flag_distribution(master: DataFrame) -> DataFrame:
    """Count campaigns for each observed number of underperformance flags."""
    counts_df = master.groupBy("underperforming_flags").agg(
        F.count("*").alias("campaigns")
    )
    return counts_df.orderBy("underperforming_flags")


def tier_distribution(master: DataFrame) -> DataFrame:
    """Return the count and percentage of campaigns per observed tier, largest first."""
    counts_df = master.groupBy("performance_tier").agg(F.count("*").alias("campaigns"))
    share_pct = exact_ratio(
        F.col("campaigns") * 100, F.sum("campaigns").over(Window.partitionBy())
    )
    shares_df = counts_df.withColumn("pct", F.bround(share_pct, 1).cast("double"))
    return shares_df.orderBy(F.desc("campaigns"), "performance_tier")


def worst_underperformers(
    master: DataFrame, length: int = rules.DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``length`` underperformers with the lowest ROAS."""
    return (
        master.where(is_underperformer())
        .select(
            "campaign_id",
            "channel",
            "campaign_type",
            "ctr",
            "cvr",
            "roas",
            "underperforming_flags",
            "performance_tier",
        )
        .orderBy(F.asc_nulls_last("roas"), "campaign_id")
        .limit(length)
    )


def spend_vs_revenue(master: DataFrame) -> DataFrame:
    """Return one bubble per campaign with a non-null channel. Null ROAS is sized as break-even."""
    size = F.coalesce("roas", F.lit(rules.BREAK_EVEN_ROAS)) * BUBBLE_SCALE
    return master.where("channel IS NOT NULL").select(
        "campaign_id",
        "channel",
        "total_spend",
        "total_revenue",
        size.alias("bubble_size"),
    )


def breakeven_lines(master: DataFrame) -> DataFrame:
    """Return the endpoints of the reference lines, extended to span all campaigns."""
    axis_max = F.greatest(F.max("total_spend"), F.max("total_revenue")).cast("double")
    lines = [
        F.struct(F.lit(name).alias("line_name"), F.lit(roas).alias("roas"))
        for name, roas in GUIDE_LINES.items()
    ]
    return (
        master.agg(axis_max.alias("spend_end"))
        .select(F.inline(F.array(lines)), "spend_end")
        .withColumn("revenue_end", F.col("spend_end") * F.col("roas"))
    )


def _aggregate_roas_cells(master: DataFrame) -> DataFrame:
    return (
        master.where("channel IS NOT NULL AND campaign_type IS NOT NULL")
        .groupBy("channel", "campaign_type")
        .agg(F.count("*").alias("campaigns"), *_mean_columns("roas", places=2))
    )


def roas_pivot(master: DataFrame) -> DataFrame:
    """Return the mean ROAS heat map in long format: one row per cell, including empty cells.

    The axes are the distinct channels and campaign types in the data. Scans ``master`` more than once.
    """
    cells_df = _aggregate_roas_cells(master)
    types_df = cells_df.select("campaign_type").distinct().limit(MAX_HEAT_MAP_TYPES + 1)
    limit_error = F.raise_error(f"more than {MAX_HEAT_MAP_TYPES} campaign types")
    cardinality_check = F.when(F.count("*") > MAX_HEAT_MAP_TYPES, limit_error)
    type_axis = types_df.agg(
        cardinality_check.otherwise(F.collect_list("campaign_type"))
    ).scalar()
    grid_df = (
        cells_df.select("channel")
        .distinct()
        .withColumn("types", type_axis)
        .select("channel", F.explode("types").alias("campaign_type"))
    )
    joined_df = grid_df.join(cells_df, ["channel", "campaign_type"], "left")
    return joined_df.withColumn("campaigns", or_zero("campaigns"))


def _disambiguate_column_names(labels: Iterable[str]) -> list[str]:
    """Add a numeric suffix to labels that would collide as case-insensitive Spark column names."""
    names = {}
    for label in labels:
        candidates = chain([label], (f"{label} ({suffix})" for suffix in count(2)))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return [*names.values()]


def roas_heatmap(master: DataFrame) -> DataFrame:
    """Return ``roas_pivot`` in wide format: channel rows and campaign type columns, sorted by name.

    Scans ``master`` twice. Fails if the number of types exceeds ``spark.sql.pivotMaxValues``.
    """
    wide_df = (
        _aggregate_roas_cells(master)
        .groupBy("channel")
        .pivot("campaign_type")
        .agg(F.first("avg_roas"))
    )
    return wide_df.toDF(*_disambiguate_column_names(wide_df.columns)).orderBy("channel")


def monthly_totals(master: DataFrame) -> DataFrame:
    """Aggregate spend and revenue (to the cent) and pooled ROAS by start month."""
    return (
        master.where("start_date IS NOT NULL")
        .groupBy(month_label("start_date").alias("month"))
        .agg(
            sum_money("total_spend").alias("spend"),
            sum_money("total_revenue").alias("revenue"),
            F.count("*").alias("campaigns"),
            _pooled_roas(),
        )
        .orderBy("month")
    )
