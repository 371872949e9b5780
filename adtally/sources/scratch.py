"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.filesystem import TemporaryFolder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else as long as the application.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark), prefix)
    if scope := _current_scope.get():
        scope.callback(folder.remove)
    return folder.path


def create_application_folder(spark: SparkSession, prefix: str) -> str:
    """Like ``create_scratch_folder``, but always keep the folder until the application exits."""
    return TemporaryFolder(spark, _get_scratch_root(spark), prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Intended for long-running applications. DataFrames built inside must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and return a scan of the files.

    Use for results that are read more than once. Unlike caching, this uses no executor memory and
    needs no recomputation after executor loss. Downstream plans get column pruning and accurate
    size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
