"""The stored campaign table, maintained from a change feed of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.cleaning import is_funded
from adtally.sources import schemas
from adtally.sources.versioned import SnapshotTable

_STORED_SCHEMA = schemas.concat_schemas(
    schemas.CAMPAIGN_EDITS, schemas.make_schema(was_loaded=schemas.BOOLEAN)
)


class CampaignTable:
    """A table with one row per campaign and last-write-wins upserts.

    Each row stores the id and timestamp of its latest edit, and deleted campaigns are retained as
    tombstones. Duplicate or out-of-order edits therefore give the same result, however they are
    batched into merges.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = SnapshotTable(spark, root, _STORED_SCHEMA)

    def exists(self) -> bool:
        """Return whether the table has been loaded."""
        return bool(self._table.versions())

    def load(self, campaigns: DataFrame) -> None:
        """Overwrite the table with ``campaigns``, which must have unique ids."""
        initial_metadata = {
            "edit_id": F.lit(None).cast(schemas.LONG),
            "edited_at": F.lit(None).cast(schemas.TIMESTAMP),
            "is_deleted": F.lit(False),
            "was_loaded": F.lit(True),
        }
        self._table.replace(campaigns.withColumns(initial_metadata), "load")

    def merge(self, edits: DataFrame) -> None:
        """Upsert edits, keeping the latest per campaign by ``edited_at``, then ``edit_id``."""
        candidates = self._table.read().unionByName(
            edits.withColumn("was_loaded", F.lit(False))
        )
        record = F.struct(
            *(name for name in schemas.CAMPAIGN_EDITS.names if name != "campaign_id")
        )
        merged = candidates.groupBy("campaign_id").agg(
            F.max_by(record, F.struct("edited_at", "edit_id")).alias("latest"),
            F.bool_or("was_loaded").alias("was_loaded"),
        )
        self._table.replace(
            merged.select("campaign_id", "latest.*", "was_loaded"), "merge"
        )

    def read(self) -> DataFrame:
        """Return funded, non-deleted campaigns with their ``outcome`` since the initial load."""
        outcome = (
            F.when(F.isnull("edit_id"), "kept")
            .when(F.col("was_loaded"), "updated")
            .otherwise("inserted")
        )
        current_campaigns = self._table.read().filter(
            ~F.col("is_deleted") & is_funded()
        )
        return current_campaigns.select(
            *schemas.CAMPAIGNS.names,
            outcome.alias("outcome"),
            F.col("edit_id").alias("last_edit_id"),
        )
