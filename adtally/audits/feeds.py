"""Data quality checks for the daily feeds: duplicate rows, late arrivals and order values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.audits.money import union_feed_amounts
from adtally.functions.numeric import MONEY, or_zero, ratio, to_cents, to_dollars
from adtally.sources import schemas

# Maximum allowed difference between the reported and computed order values.
ORDER_VALUE_TOLERANCE_CENTS = 1


def _aggregate_duplicate_surplus(
    feed: DataFrame, source_name: str, dedup_columns: list[str], amount_column: str
) -> DataFrame:
    occurrences = F.col("count")
    cents = or_zero(to_cents(amount_column))
    return (
        feed.groupBy(dedup_columns)
        .count()
        .groupBy(F.lit(source_name).alias("source_name"), "campaign_id")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("surplus_rows"),
            to_dollars(F.sum(occurrences * cents)).alias("total_usd"),
            to_dollars(F.sum((occurrences - 1) * cents)).alias("surplus_usd"),
        )
        .filter("surplus_rows > 0")
    )


def summarize_duplicate_facts(ads: DataFrame, conversions: DataFrame) -> DataFrame:
    """Summarize duplicate raw rows and their amounts per feed and campaign, ignoring arrival time."""
    return _aggregate_duplicate_surplus(
        ads, "ads", schemas.ADS.names, "spend_usd"
    ).unionByName(
        _aggregate_duplicate_surplus(
            conversions, "conversions", schemas.CONVERSIONS.names, "revenue_usd"
        )
    )


def late_arrival_profile(
    clean_ads: DataFrame, clean_conversions: DataFrame
) -> DataFrame:
    """Aggregate row counts and amounts by feed and days of delay, with cumulative shares."""
    delay_days = F.datediff(F.col("received_at").cast("date"), "date")
    feed_window = Window.partitionBy("source_name")

    def cumulative_share(measure: str) -> Column:
        return ratio(
            F.sum(measure).over(feed_window.orderBy("delay_days")),
            F.sum(measure).over(feed_window),
        )

    return (
        union_feed_amounts(clean_ads, clean_conversions)
        .filter("date IS NOT NULL")
        .groupBy("source_name", delay_days.alias("delay_days"))
        .agg(F.count("*").alias("row_count"), F.sum("cents").alias("cents"))
        .select(
            "source_name",
            "delay_days",
            "row_count",
            to_dollars("cents").alias("amount_usd"),
            cumulative_share("row_count").alias("rows_share"),
            cumulative_share("cents").alias("amount_share"),
        )
    )


def _order_value_cents() -> Column:
    cents_per_order = to_cents("try_divide(double(revenue_usd), conversions)")
    return F.when(F.col("conversions") > 0, cents_per_order).otherwise(0)


def daily_order_value(conversions: DataFrame) -> DataFrame:
    """Set ``avg_order_value`` to revenue per order, rounded to the cent, or 0 with no orders."""
    return conversions.withColumn(
        "avg_order_value", to_dollars(_order_value_cents()).cast(MONEY)
    )


def order_value_audit(conversions: DataFrame) -> DataFrame:
    """Compare each raw row's reported order value with the computed value."""
    computed_cents = _order_value_cents()
    diff_cents = F.abs(computed_cents - to_cents("avg_order_value"))
    status = (
        F.when(diff_cents <= ORDER_VALUE_TOLERANCE_CENTS, "ok")
        .when(diff_cents.isNull(), "missing")
        .otherwise("differs")
    )
    return conversions.select(
        "campaign_id",
        "date",
        "conversions",
        "revenue_usd",
        F.col("avg_order_value").alias("reported_value"),
        to_dollars(computed_cents).cast(MONEY).alias("computed_value"),
        status.alias("status"),
    )
