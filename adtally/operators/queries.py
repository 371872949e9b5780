"""Queries that run each stage of the campaign master pipeline on a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import (
    classification,
    master,
    planning,
    profiling,
    rollup,
    validation,
)
from adtally.sources import schemas
from adtally.sources.scratch import create_scratch_folder
from adtally.warehouse import Warehouse


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of every warehouse table."""
    warehouse = Warehouse(spark, data_dir)
    return profiling.table_shapes(
        {name: warehouse.table(name) for name in schemas.TABLES}
    )


def clean_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return funded campaigns with their duration, and write duplicate ids to a separate directory."""
    campaigns = Warehouse(spark, data_dir).clean_campaigns()
    validation.report_duplicate_keys(
        campaigns, output_dir or create_scratch_folder(spark, "repeated-ids")
    )
    return campaigns


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate campaign ids among funded campaigns."""
    return validation.duplicate_keys(Warehouse(spark, data_dir).clean_campaigns())


def clean_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad rows with positive impressions and spend, excluding CTR outliers."""
    return Warehouse(spark, data_dir).clean_ads()


def clean_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rows with negative revenue and null order values set to zero."""
    return Warehouse(spark, data_dir).clean_conversions()


def ad_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime delivery metrics per campaign id."""
    return rollup.ad_rollup(Warehouse(spark, data_dir).clean_ads())


def conversion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime conversions and revenue per campaign id."""
    return rollup.conversion_rollup(Warehouse(spark, data_dir).clean_conversions())


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime delivery metrics, conversions and revenue per campaign id that has ads."""
    return rollup.campaign_rollup(Warehouse(spark, data_dir).activity())


def campaign_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every funded campaign row with its lifetime metrics."""
    campaigns = Warehouse(spark, data_dir).clean_campaigns()
    return master.enrich_campaigns(campaigns, campaign_rollup(spark, data_dir))


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every funded campaign row with its lifetime metrics and the eight KPIs."""
    campaigns = Warehouse(spark, data_dir).clean_campaigns()
    return master.campaign_kpis(campaigns, campaign_rollup(spark, data_dir))


def campaign_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funded campaign rows that fail validation, with their quarantine reason."""
    warehouse = Warehouse(spark, data_dir)
    totals = rollup.lifetime_totals(warehouse.activity())
    return master.get_quarantined_rows(
        master.with_quarantine_reason(warehouse.clean_campaigns(), totals)
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six validation checks on all funded campaigns, as a dry run of the strict job."""
    warehouse = Warehouse(spark, data_dir)
    totals = rollup.lifetime_totals(warehouse.activity())
    return validation.validation_report(
        master.campaign_kpis(warehouse.clean_campaigns(), totals)
    )


def kpi_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower-quartile rates below which campaigns are flagged."""
    return classification.threshold_summary(Warehouse(spark, data_dir).stored_master())


def campaign_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's three flags and the KPIs they are based on."""
    flags = ("flag_low_ctr", "flag_low_cvr", "flag_low_roas", "underperforming_flags")
    return (
        Warehouse(spark, data_dir)
        .master()
        .select("campaign_id", "ctr", "cvr", "roas", *flags)
    )


def performance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's ROAS and performance tier."""
    campaigns = Warehouse(spark, data_dir).unflagged_master()
    return campaigns.select("campaign_id", "roas", "performance_tier")


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's recommended action: pause, review or monitor."""
    action = classification.recommended_action().alias("recommended_action")
    campaigns = Warehouse(spark, data_dir).master()
    return campaigns.select("campaign_id", "underperforming_flags", action)


def campaign_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized id and name of every campaign row."""
    return planning.campaign_labels(Warehouse(spark, data_dir).table("campaigns"))


def campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight days of every funded campaign, with their planned spend."""
    return planning.campaign_calendar(Warehouse(spark, data_dir).clean_campaigns())
