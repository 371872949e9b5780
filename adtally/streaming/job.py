"""Shared streaming infrastructure: feed sources, checkpointing and exactly-once output."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.sources import schemas
from adtally.sources.scratch import scratch_scope
from adtally.sources.versioned import VersionedFolder

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``folder``, using a warehouse table's schema."""
    reader = spark.readStream.schema(schemas.TABLES[table_name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)


class StreamJob:
    """Base class for streaming jobs that store their checkpoint and output under ``output_dir``.

    Restarting a job with the same directory resumes it from its checkpoint.

    Args:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the job runs
            until stopped. Otherwise it processes all available data and then terminates.
        partitions: Number of shuffle partitions, defaulting to the session setting. For a job with
            a state store, the number is fixed permanently on the first run.
        keep_versions: Number of latest versions to retain. If set, each batch deletes data written
            earlier in this run that those versions no longer need. By default nothing is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        interval: str | None = None,
        partitions: int | None = None,
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.table_dir = f"{output_dir}/table"
        self._checkpoint_dir = f"{output_dir}/checkpoint"
        self._keep_versions = keep_versions
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(partitions)

    def _for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query that frees scratch space after processing each batch."""
        writer = stream_df.writeStream.foreachBatch(
            scratch_scope()(process_batch)
        ).trigger(**self._trigger)
        # A query copies the session configuration when it starts.
        with _override_session_conf(self.spark, self._settings):
            return writer.start(
                outputMode="update", checkpointLocation=self._checkpoint_dir
            )

    def _commit_each_batch(
        self,
        stream_df: DataFrame,
        target: VersionedFolder,
        commit: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Start a query that calls ``commit`` to write each batch as a labeled version of ``target``.

        Spark replays the last batch after a failure; its label shows whether it is already committed.
        """

        def commit_once(batch: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if label in target.labels():
                # Stateful operators commit their state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
            else:
                commit(batch, label)
            if self._keep_versions:
                target.expire(self._keep_versions)

        return self._for_each_batch(stream_df, commit_once)
