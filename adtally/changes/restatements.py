"""Merge restatements (corrected daily totals from ad platforms) and measure their impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.numeric import sum_where
from adtally.operators import rollup
from adtally.operators.cleaning import clean_ads
from adtally.operators.joins import join_lookup_table
from adtally.operators.master import classify_campaigns, valid_campaign_kpis
from adtally.sources import schemas
from adtally.sources.scratch import materialize
from adtally.sources.versioned import MonthPartitionedTable, collect_month_keys

_CAMPAIGN_DAY_KEYS = ["campaign_id", "date"]
_STORED_SCHEMA = schemas.concat_schemas(
    schemas.AD_FEED, schemas.make_schema(restatement_id=schemas.LONG)
)

# Master columns compared before and after restatement, keyed by output column suffix.
_COMPARED_COLUMNS = {
    "spend": "total_spend",
    "roas": "roas",
    "flags": "underperforming_flags",
    "tier": "performance_tier",
}


def _as_ad_rows(restatements: DataFrame) -> DataFrame:
    return restatements.withColumnRenamed("restated_at", "received_at").select(
        _STORED_SCHEMA.names
    )


def _latest_per_day(corrections: DataFrame) -> DataFrame:
    # Restatement ids are unique, so the metric fields never act as tiebreakers.
    correction = F.struct(
        "received_at", "restatement_id", "impressions", "clicks", "spend_usd"
    )
    latest = corrections.groupBy(_CAMPAIGN_DAY_KEYS).agg(
        F.max(correction).alias("latest")
    )
    return latest.select(*_CAMPAIGN_DAY_KEYS, "latest.*")


class AdTable:
    """A table of raw ad rows in which a restatement replaces all rows for its campaign and date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MonthPartitionedTable(spark, root, _STORED_SCHEMA)

    def exists(self) -> bool:
        """Return whether the table has been loaded."""
        return bool(self._table.versions())

    def load(self, ads: DataFrame) -> None:
        """Write the initial rows of a new table."""
        if self.exists():
            raise FileExistsError(f"{self._table.root} already holds a table")
        initial_rows = ads.withColumn("restatement_id", F.lit(None).cast(schemas.LONG))
        self._table.replace_months(initial_rows, "load")

    def merge(self, restatements: DataFrame) -> None:
        """Upsert restatements, rewriting only the affected month partitions.

        New and previously applied restatements are deduplicated together, keeping the latest by
        ``restated_at`` and then id, so merges are idempotent and order-independent.
        """
        existing_rows = self._table.read(collect_month_keys(restatements))
        applied_restatements = existing_rows.filter("restatement_id IS NOT NULL")
        latest_restatements = materialize(
            _latest_per_day(applied_restatements.unionByName(_as_ad_rows(restatements)))
        )
        unchanged_rows = existing_rows.join(
            latest_restatements, _CAMPAIGN_DAY_KEYS, "left_anti"
        )
        self._table.replace_months(
            unchanged_rows.unionByName(latest_restatements), "merge"
        )

    def read(self) -> DataFrame:
        """Return all rows; ``restatement_id`` is null for rows that were never restated."""
        return self._table.read()


def _totals_before_and_after(
    ads: DataFrame, clean_conversions: DataFrame, restatements: DataFrame
) -> DataFrame:
    """Compute lifetime totals for ``version`` 'old' and 'new' in a single pass over each feed."""
    corrections = _latest_per_day(_as_ad_rows(restatements))
    restated_days = restatements.groupBy(_CAMPAIGN_DAY_KEYS).agg(
        F.lit("old").alias("only_in")
    )
    reported = rollup.ad_activity(
        join_lookup_table(clean_ads(ads), restated_days, _CAMPAIGN_DAY_KEYS), "only_in"
    )
    corrected = rollup.ad_activity(clean_ads(corrections)).withColumn(
        "only_in", F.lit("new")
    )
    activity = reported.unionByName(corrected).unionByName(
        rollup.conversion_activity(clean_conversions), allowMissingColumns=True
    )

    def version_totals(version: str) -> Column:
        in_version = F.isnull("only_in") | (F.col("only_in") == version)
        totals = (
            sum_where(in_version, name).alias(name) for name in rollup.METRIC_COLUMNS
        )
        return F.struct(F.lit(version).alias("version"), *totals)

    campaign_totals = activity.groupBy("campaign_id").agg(
        F.array(version_totals("old"), version_totals("new")).alias("all")
    )
    return rollup.to_lifetime_totals(
        campaign_totals.select("campaign_id", F.inline("all"))
    )


def restatement_impact(
    clean_campaigns: DataFrame,
    ads: DataFrame,
    clean_conversions: DataFrame,
    restatements: DataFrame,
) -> DataFrame:
    """Return the campaigns that restatements add to, remove from or change in the master.

    Quartile thresholds are recomputed, so a campaign can change without being restated itself.
    """
    totals = _totals_before_and_after(ads, clean_conversions, restatements)
    kpis = materialize(
        valid_campaign_kpis(clean_campaigns.select("campaign_id"), totals)
    )

    def build_master(version: str) -> DataFrame:
        compared_columns = (
            F.col(name).alias(f"{version}_{suffix}")
            for suffix, name in _COMPARED_COLUMNS.items()
        )
        return classify_campaigns(kpis.filter(F.col("version") == version)).select(
            "campaign_id", *compared_columns
        )

    old_values, new_values = (
        F.struct(*(f"{version}_{suffix}" for suffix in _COMPARED_COLUMNS))
        for version in ("old", "new")
    )
    change_kind = (
        F.when(F.isnull("old_spend"), "added")
        .when(F.isnull("new_spend"), "removed")
        .when(old_values != new_values, "changed")
    )
    paired_columns = (
        f"{version}_{suffix}"
        for suffix in _COMPARED_COLUMNS
        for version in ("old", "new")
    )
    return (
        build_master("old")
        .join(build_master("new"), "campaign_id", "full")
        .select("campaign_id", change_kind.alias("change_kind"), *paired_columns)
        .filter("change_kind IS NOT NULL")
    )
