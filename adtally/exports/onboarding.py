"""End-to-end ingestion of raw agency exports into the published master."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.exports.store import ExportStore
from adtally.functions.numeric import or_zero, sums, to_dollars
from adtally.operators.cleaning import clean_ads, clean_campaigns, clean_conversions
from adtally.operators.rollup import union_activity
from adtally.plans.master_job import build_and_publish
from adtally.plans.publishing import read_master
from adtally.sources import schemas
from adtally.sources.versioned import VersionedFolder

# The export kind that is unioned with each source table.
_EXPORT_KIND_BY_TABLE = {
    "campaigns": "campaigns",
    "ad_performance": "ads",
    "daily_conversions": "conversions",
    "audience_segments": "segments",
}


def _with_export_shares(master_df: DataFrame, store: ExportStore) -> DataFrame:
    campaigns_df = clean_campaigns(store.table("campaigns"))
    lineage_df = campaigns_df.groupBy("campaign_id").agg(
        F.min("file_name").alias("source_file")
    )
    ads_df = clean_ads(store.table("ads"))
    conversions_df = clean_conversions(store.table("conversions"))
    grouped_activity = union_activity(ads_df, conversions_df).groupBy("campaign_id")
    return (
        master_df.join(lineage_df, "campaign_id", "left")
        .join(
            grouped_activity.agg(*sums("spend_cents", "revenue_cents")),
            "campaign_id",
            "left",
        )
        .select(
            "campaign_id",
            "source_file",
            "channel",
            "total_spend",
            "total_revenue",
            to_dollars(or_zero("spend_cents")).alias("export_spend"),
            to_dollars(or_zero("revenue_cents")).alias("export_revenue"),
            "roas",
            "underperforming_flags",
            "performance_tier",
        )
    )


def onboard_exports(
    sources: Mapping[str, DataFrame], lines_df: DataFrame, output_dir: str
) -> DataFrame:
    """Load the new export files, and publish one master from the sources and all loaded rows.

    Under ``output_dir``, ``exports`` holds an ``ExportStore`` with the rejected lines, and
    ``master`` holds the master and its quarantine list. Loading is idempotent per file. Returns the
    published campaigns with their source file and the spend and revenue contributed by exports.
    """
    spark = lines_df.sparkSession
    store = ExportStore(spark, f"{output_dir}/exports")
    store.load(lines_df)

    def union_with_exports(name: str) -> DataFrame:
        columns = schemas.SOURCES[name].names
        return (
            sources[name]
            .select(columns)
            .union(store.table(_EXPORT_KIND_BY_TABLE[name]).select(columns))
        )

    master_folder = VersionedFolder(spark, f"{output_dir}/master")
    build_and_publish(
        {name: union_with_exports(name) for name in sources}, master_folder
    )
    return _with_export_shares(read_master(spark, master_folder.root), store)
