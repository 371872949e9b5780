"""Aggregate daily ad and conversion rows into totals per campaign.

The two feeds are unioned into one *activity* DataFrame of additive metrics instead of being joined.
A single aggregation then covers both. This avoids join fan-out, and skewed campaigns are reduced by
map-side aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally import rules
from adtally.functions.formulas import cents, scaled_integer
from adtally.functions.numeric import or_zero, ratio, sums, to_dollars

# The additive columns of an activity DataFrame. They are never null.
METRIC_COLUMNS = (
    "impressions",
    "clicks",
    "spend_cents",
    "conversions",
    "revenue_cents",
)
MEAN_COMPONENT_COLUMNS = (
    "ad_rows",
    "ctr_units",
    "conversion_rows",
    "order_value_cents",
)

_CTR_DECIMAL_PLACES = rules.KPI_DECIMAL_PLACES["ctr"]
_HAS_ADS_FILTER = "campaign_id IS NOT NULL AND impressions > 0"


def _to_activity(df: DataFrame, *extra_columns: str, **metric_exprs: str) -> DataFrame:
    columns = (
        f"bigint({metric_exprs.get(name, 0)}) AS {name}"
        for name in METRIC_COLUMNS + MEAN_COMPONENT_COLUMNS
    )
    return df.selectExpr("campaign_id", "date", *extra_columns, *columns)


def ad_activity(clean_ads: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert cleaned ad rows to the activity schema, keeping any ``extra_columns``."""
    return _to_activity(
        clean_ads,
        *extra_columns,
        impressions="impressions",
        clicks="clicks",
        spend_cents=cents("spend_usd"),
        ad_rows="1",
        ctr_units=scaled_integer("ctr", _CTR_DECIMAL_PLACES),
    )


def conversion_activity(clean_conversions: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert cleaned conversion rows to the activity schema, keeping any ``extra_columns``."""
    return _to_activity(
        clean_conversions,
        *extra_columns,
        conversions="coalesce(conversions, 0)",
        revenue_cents=cents("coalesce(revenue_usd, 0)"),
        conversion_rows="1",
        order_value_cents=cents("avg_order_value"),
    )


def union_activity(clean_ads: DataFrame, clean_conversions: DataFrame) -> DataFrame:
    """Union both feeds, batch or streaming, into one activity DataFrame."""
    return ad_activity(clean_ads).unionByName(conversion_activity(clean_conversions))


def daily_totals(activity: DataFrame) -> DataFrame:
    """Sum ``METRIC_COLUMNS`` per campaign and day, excluding rows with a null id or date.

    The result has at most one row per campaign and calendar day regardless of input volume, so
    windows and joins by campaign on it are not skewed.
    """
    valid_activity = activity.filter("campaign_id IS NOT NULL AND date IS NOT NULL")
    return valid_activity.groupBy("campaign_id", "date").agg(*sums(*METRIC_COLUMNS))


def _total_columns() -> dict[str, Column]:
    return {
        "total_impressions": F.col("impressions"),
        "total_clicks": F.col("clicks"),
        "total_spend": to_dollars("spend_cents"),
        "total_conversions": F.col("conversions"),
        "total_revenue": to_dollars("revenue_cents"),
    }


def to_lifetime_totals(metrics: DataFrame) -> DataFrame:
    """Convert summed ``METRIC_COLUMNS`` to the master's names and types, keeping ids with ads."""
    return (
        metrics.filter(_HAS_ADS_FILTER)
        .withColumns(_total_columns())
        .drop(*METRIC_COLUMNS)
    )


def lifetime_totals(activity: DataFrame) -> DataFrame:
    """Sum the five KPI input metrics per campaign id that has ads. Requires one shuffle."""
    return to_lifetime_totals(
        activity.groupBy("campaign_id").agg(*sums(*METRIC_COLUMNS))
    )


def to_partial_aggregates(activity: DataFrame) -> DataFrame:
    """Convert activity to mergeable partial aggregates, keyed by 64-day block instead of date.

    ``day_mask`` is a bitmap of the days with ads. It gives an exact distinct day count without
    keeping a row per campaign-day, and allows partials from separate loads to be merged.
    """
    return activity.withColumns(
        {
            "day_block": F.expr("shiftright(unix_date(date), 6)"),
            "day_mask": F.expr("shiftleft(ad_rows, pmod(unix_date(date), 64))"),
        }
    ).drop("date")


def merge_partials(partials: DataFrame, *apart: str) -> DataFrame:
    """Merge partial aggregates by campaign, day block and any extra grouping columns in ``apart``."""
    return partials.groupBy("campaign_id", "day_block", *apart).agg(
        F.bit_or("day_mask").alias("day_mask"),
        *sums(*METRIC_COLUMNS, *MEAN_COMPONENT_COLUMNS),
    )


def delivery_days(partials: DataFrame) -> DataFrame:
    """Decode merged partials into the ``campaign_id`` and ``date`` of each day with ads."""
    return (
        partials.filter("day_mask != 0")
        .withColumn("day", F.explode(F.expr("sequence(0, 63)")))
        .filter("getbit(day_mask, day) = 1")
        .selectExpr("campaign_id", "date_from_unix_date(day_block * 64 + day) AS date")
    )


def finalize_rollup(partials: DataFrame) -> DataFrame:
    """Aggregate merged partials into the eight lifetime metrics per campaign id that has ads."""
    active_days = or_zero(F.sum(F.bit_count("day_mask"))).cast("int")
    means = {
        "avg_daily_ctr": F.expr(f"ctr_units / (ad_rows * 1e{_CTR_DECIMAL_PLACES})"),
        "avg_order_value": F.expr(
            "try_divide(order_value_cents, conversion_rows * 100)"
        ),
    }
    return (
        partials.groupBy("campaign_id")
        .agg(
            *sums(*METRIC_COLUMNS, *MEAN_COMPONENT_COLUMNS),
            active_days.alias("active_days"),
        )
        .filter(_HAS_ADS_FILTER)
        .withColumns(_total_columns() | means)
        .select(
            "campaign_id",
            "total_impressions",
            "total_clicks",
            "total_spend",
            "avg_daily_ctr",
            "active_days",
            "total_conversions",
            "total_revenue",
            "avg_order_value",
        )
    )


def campaign_rollup(activity: DataFrame) -> DataFrame:
    """Return ``lifetime_totals`` plus the mean daily CTR, active days and mean order value.

    A campaign without conversion rows has zero conversions and revenue, and a null order value.
    """
    return finalize_rollup(merge_partials(to_partial_aggregates(activity)))


def ad_rollup(clean_ads: DataFrame) -> DataFrame:
    """Return only the ad delivery metrics of ``campaign_rollup``."""
    full_rollup = campaign_rollup(ad_activity(clean_ads))
    return full_rollup.drop("total_conversions", "total_revenue", "avg_order_value")


def conversion_rollup(clean_conversions: DataFrame) -> DataFrame:
    """Return conversions, revenue and mean order value per campaign id, with or without ads."""
    order_value = ratio(F.sum("order_value_cents"), F.count("*") * 100)
    return (
        conversion_activity(clean_conversions)
        .filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            F.sum("conversions").alias("total_conversions"),
            to_dollars(F.sum("revenue_cents")).alias("total_revenue"),
            order_value.alias("avg_order_value"),
        )
    )
