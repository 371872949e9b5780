"""Query entry points that apply each change feed from a warehouse directory.

Queries that persist a table write it to ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.changes import hindsight, history, restatements
from adtally.changes.campaign_table import CampaignTable
from adtally.sources.scratch import create_scratch_folder
from adtally.sources.versioned import publish_snapshot
from adtally.warehouse import Warehouse


def _load_campaign_states(warehouse: Warehouse) -> DataFrame:
    edits = warehouse.table("campaign_edits")
    return history.build_campaign_states(warehouse.unambiguous_campaigns(), edits)


def campaign_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the campaign table if needed, upsert the edits and return the result."""
    warehouse = Warehouse(spark, data_dir)
    table = CampaignTable(
        spark, output_dir or create_scratch_folder(spark, "campaigns")
    )
    if not table.exists():
        table.load(warehouse.unambiguous_campaigns())
    table.merge(warehouse.table("campaign_edits"))
    return table.read()


def campaign_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the campaign version history table and return its contents."""
    versions = history.build_campaign_history(
        _load_campaign_states(Warehouse(spark, data_dir))
    )
    return publish_snapshot(
        versions, output_dir or create_scratch_folder(spark, "campaign-history")
    )


def spend_by_channel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by each campaign's channel as of the spend date."""
    warehouse = Warehouse(spark, data_dir)
    return history.spend_by_channel_as_of(
        _load_campaign_states(warehouse), warehouse.clean_ads()
    )


def ad_restatement_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the raw ad table if needed, merge the restatements and return the result."""
    warehouse = Warehouse(spark, data_dir)
    table = restatements.AdTable(
        spark, output_dir or create_scratch_folder(spark, "ads")
    )
    if not table.exists():
        table.load(warehouse.table("ad_performance"))
    table.merge(warehouse.table("ad_restatements"))
    return table.read()


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns whose spend, ROAS, flags or tier change after restatements."""
    warehouse = Warehouse(spark, data_dir)
    return restatements.restatement_impact(
        warehouse.clean_campaigns(),
        warehouse.table("ad_performance"),
        warehouse.clean_conversions(),
        warehouse.table("ad_restatements"),
    )


def _load_raw_feeds(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.table("ad_performance"), warehouse.table("daily_conversions")


def master_month_end_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Backfill month-end master snapshots for one or all months and return the full history."""
    warehouse = Warehouse(spark, data_dir)
    table = hindsight.MasterHistory(
        spark, output_dir or create_scratch_folder(spark, "master-history")
    )
    table.backfill(_load_campaign_states(warehouse), *_load_raw_feeds(warehouse), month)
    return table.read()


def pause_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend saved and revenue lost by pausing flagged campaigns at weekly reviews."""
    warehouse = Warehouse(spark, data_dir)
    return hindsight.pause_rule_backtest(
        warehouse.unambiguous_campaigns(), *_load_raw_feeds(warehouse)
    )
