"""Streaming ingestion: parse raw exports into typed tables and deduplicate ad reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.exports.store import ExportStore
from adtally.exports.text_files import number_lines, scan_text
from adtally.operators.cleaning import clean_ads, daily_ctr
from adtally.sources import schemas
from adtally.sources.versioned import MonthPartitionedTable, collect_month_keys
from adtally.streaming.job import StreamJob

_DEDUPLICATED_ADS_SCHEMA = schemas.concat_schemas(
    schemas.ADS, schemas.make_schema(ctr=schemas.RATE)
)


class ExportIngestJob(StreamJob):
    """Appends incoming export files to an ``ExportStore``.

    The store skips files it has already loaded, so replaying a batch is idempotent.
    """

    @property
    def store(self) -> ExportStore:
        """The store holding the typed tables, quarantine and ledger that the job writes."""
        return ExportStore(self.spark, self.table_dir)

    def start(self, lines: DataFrame, kind: str | None = None) -> StreamingQuery:
        """Ingest a stream of ``schemas.EXPORT_LINES``. A file must not be split across batches."""
        return self._for_each_batch(
            lines, lambda batch, _: self.store.load(batch, kind)
        )

    def watch(self, folder: str, kind: str | None = None) -> StreamingQuery:
        """Ingest raw CSV files as they arrive under ``folder``."""
        return self._for_each_batch(
            scan_text(self.spark.readStream, folder),
            lambda batch, _: self.store.load(number_lines(batch), kind),
        )


class AdDeduplicationJob(StreamJob):
    """Cleans the ad feed and writes each distinct report exactly once.

    Duplicates are dropped however late they arrive, so a state store would grow without bound.
    Instead, each batch is deduplicated against the output table, reading only the month partitions
    that the batch covers.
    """

    @property
    def _table(self) -> MonthPartitionedTable:
        return MonthPartitionedTable(
            self.spark, self.table_dir, _DEDUPLICATED_ADS_SCHEMA
        )

    def start(self, ads: DataFrame) -> StreamingQuery:
        """Deduplicate a stream of raw ad rows."""
        reports = clean_ads(ads).select(schemas.ADS.names)
        return self._commit_each_batch(reports, self._table, self._append_unseen)

    def _append_unseen(self, batch: DataFrame, label: str) -> None:
        existing_reports = (
            self._table.read(collect_month_keys(batch))
            .drop("ctr")
            .withColumn("seen", F.lit(True))
        )
        # Aggregate instead of anti-joining, so partial aggregation drops duplicates before the shuffle.
        new_reports = (
            existing_reports.unionByName(batch.withColumn("seen", F.lit(False)))
            .groupBy(schemas.ADS.names)
            .agg(F.bool_or("seen").alias("seen"))
            .filter("NOT seen")
        )
        self._table.append(new_reports.withColumn("ctr", daily_ctr()), label)

    def read(self) -> DataFrame:
        """Return the cleaned, deduplicated reports written so far."""
        return self._table.read()
