"""Query entry points that run each audit against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.audits import feeds, labels, money
from adtally.warehouse import Warehouse


def money_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw fact row counts and amounts by processing outcome."""
    warehouse = Warehouse(spark, data_dir)
    return money.money_reconciliation(
        warehouse.table("campaigns"),
        warehouse.table("ad_performance"),
        warehouse.table("daily_conversions"),
    )


def unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and revenue for ids missing from the campaign list."""
    warehouse = Warehouse(spark, data_dir)
    return money.unmatched_facts(
        warehouse.table("campaigns"),
        warehouse.table("ad_performance"),
        warehouse.table("daily_conversions"),
    )


def out_of_flight_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns billed outside their flight dates."""
    master, daily_totals = Warehouse(spark, data_dir).master_and_totals()
    return money.out_of_flight_spend(master, daily_totals.filter("impressions > 0"))


def repeated_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate spend and revenue."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.summarize_duplicate_facts(
        warehouse.table("ad_performance"), warehouse.table("daily_conversions")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's completeness by days of arrival delay."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.late_arrival_profile(
        warehouse.clean_ads(), warehouse.clean_conversions()
    )


def daily_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion feed with order values recomputed from revenue and orders."""
    return feeds.daily_order_value(
        Warehouse(spark, data_dir).table("daily_conversions")
    )


def order_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported order values with revenue per order."""
    return feeds.order_value_audit(
        Warehouse(spark, data_dir).table("daily_conversions")
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label to its most frequent spelling."""
    warehouse = Warehouse(spark, data_dir)
    return labels.label_variants(
        warehouse.table("campaigns"), warehouse.table("audience_segments")
    )
