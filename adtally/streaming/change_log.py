"""Change data capture (CDC) for campaigns: apply a stream of edits and log each edit's effect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adtally.operators.cleaning import is_funded
from adtally.operators.joins import join_lookup_table
from adtally.operators.ordering import assign_range_partitions
from adtally.sources import schemas
from adtally.sources.versioned import ChangeLogTable, read_parquet
from adtally.streaming.job import StreamJob

# Revisions are ordered by (edited_at, edit_id) and the latest wins. A null state is a tombstone.
_REVISION_SCHEMA = schemas.make_schema(
    edited_at=schemas.TIMESTAMP,
    edit_id=schemas.LONG,
    state=StructType(schemas.CAMPAIGNS.fields[1:]),
)
_STATE_SCHEMA = schemas.make_schema(
    campaign_id=schemas.STRING, last_seen=schemas.LONG, current=_REVISION_SCHEMA
)
_CHANGE_LOG_SCHEMA = schemas.make_schema(
    edit_id=schemas.LONG,
    campaign_id=schemas.STRING,
    edited_at=schemas.TIMESTAMP,
    effect=schemas.STRING,
    budget_before=schemas.AMOUNT,
    budget_after=schemas.AMOUNT,
)

_RANGE_PARTITION_KEYS = ["campaign_id", "range_no"]


def _latest_state_per_campaign(rows: DataFrame) -> DataFrame:
    return rows.groupBy("campaign_id").agg(
        *(F.max(name).alias(name) for name in _STATE_SCHEMA.names[1:])
    )


def _revision_struct(edited_at: Column, edit_id: Column, is_present: Column) -> Column:
    state = F.when(is_present, F.struct(*schemas.CAMPAIGN_ATTRIBUTES))
    return F.struct(edited_at, edit_id, state).cast(_REVISION_SCHEMA)


def _compute_edit_effects(edits: DataFrame) -> DataFrame:
    """Classify each edit by comparing it with the latest revision that arrived before it.

    Edits are range-partitioned, so even a heavily edited campaign is processed in parallel.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    across_ranges = (
        Window.partitionBy("campaign_id")
        .orderBy("range_no")
        .rowsBetween(*preceding_rows)
    )
    within_range = (
        Window.partitionBy(_RANGE_PARTITION_KEYS)
        .orderBy("edit_id")
        .rowsBetween(*preceding_rows)
    )
    prior_range_max = edits.groupBy(_RANGE_PARTITION_KEYS).agg(
        F.max(F.max("revision")).over(across_ranges).alias("handed")
    )
    prior_revision = F.greatest(
        "current", "handed", F.max("revision").over(within_range)
    )
    state_before = F.col("met.state")
    state_after = F.greatest("met", "revision")["state"]
    effect = (
        F.when(F.col("met.edited_at") > F.col("revision.edited_at"), "stale")
        .when(state_before.eqNullSafe(state_after), "unchanged")
        .when(state_before.isNull(), "inserted")
        .when(state_after.isNull(), "deleted")
        .otherwise("updated")
    )
    budgets = state_before["budget_usd"], state_after["budget_usd"]
    return (
        edits.join(prior_range_max, _RANGE_PARTITION_KEYS)
        .withColumn("met", prior_revision)
        .select("edit_id", "campaign_id", "revision.edited_at", effect, *budgets)
        .toDF(*_CHANGE_LOG_SCHEMA.names)
    )


class CampaignChangeLogJob(StreamJob):
    """Applies edits that arrive in ``edit_id`` order, and logs each edit's effect exactly once.

    An edit older than a previously received one is stale and has no effect. A deletion or a
    non-positive budget removes the campaign. Edits are deduplicated within and across batches.
    Each batch commits its log entries together with only the campaigns it affected.
    """

    @property
    def _table(self) -> ChangeLogTable:
        return ChangeLogTable(
            self.spark, self.table_dir, _STATE_SCHEMA, _latest_state_per_campaign
        )

    def start(self, edits: DataFrame, campaigns: DataFrame) -> StreamingQuery:
        """Start applying edits. The first run seeds the table from ``campaigns`` (unique by id)."""
        if not self._table.versions():
            initial_revision = _revision_struct(F.lit(None), F.lit(None), is_funded())
            initial_columns = {
                "last_seen": initial_revision["edit_id"],
                "current": initial_revision,
            }
            self._table.add(campaigns.withColumns(initial_columns), "load")
        is_present = ~F.col("is_deleted") & is_funded()
        revision = _revision_struct(
            F.col("edited_at"), F.col("edit_id"), is_present
        ).alias("revision")
        revisions = edits.select("campaign_id", "edit_id", revision)
        return self._commit_each_batch(revisions, self._table, self._apply)

    def _apply(self, batch: DataFrame, label: str) -> None:
        edits_with_state = join_lookup_table(
            batch.distinct(), self._table.read(), "campaign_id"
        )
        new_edits = edits_with_state.filter("last_seen IS NULL OR edit_id > last_seen")
        edits = assign_range_partitions(new_edits, "campaign_id", "edit_id")
        updates = _latest_state_per_campaign(
            edits.select("campaign_id", "edit_id", "revision").toDF(
                *_STATE_SCHEMA.names
            )
        )
        self._table.add(updates, label, log=_compute_edit_effects(edits))

    def campaigns(self) -> DataFrame:
        """Return the current row for each campaign, excluding removed campaigns."""
        existing_campaigns = self._table.read().filter("current.state IS NOT NULL")
        return existing_campaigns.select("campaign_id", "current.state.*")

    def read(self) -> DataFrame:
        """Return the change log, with one row per edit."""
        return read_parquet(self.spark, _CHANGE_LOG_SCHEMA, self._table.parts("log"))
