"""Shared helpers for Arrow UDFs: shipping code to executors, mapping batches, converting arrays."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adtally.sources.filesystem import create_file
from adtally.sources.scratch import create_application_folder

Batches = Iterator[pa.RecordBatch]

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        archive = BytesIO()
        # If the library is running from an archive, it was already shipped at job submission.
        if package_dir.is_dir():
            with ZipFile(archive, "w") as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            path = f"{create_application_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
            create_file(spark, path, archive.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release a task's freed memory to the operating system when the task ends.

    Python workers are reused across stages, and Arrow's default allocator retains much of the
    memory it allocates. The system allocator is shared with NumPy and can release memory on demand.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the non-empty Arrow batches of a DataFrame."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        with returning_memory():
            for batch in batches:
                if batch.num_rows:
                    yield from func(batch)

    return df.mapInArrow(process_partition, schema)


def map_tiles(
    df: DataFrame, func: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to rows grouped by ``tile``, a bigint key for a group of bounded size.

    ``func`` receives many complete tiles at once, along with their row boundaries, which avoids one
    Python call per tile when there are millions of small tiles.
    """
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        pending = []
        with returning_memory():
            for batch in batches:
                table = pa.Table.from_batches([*pending, batch])
                bounds = run_bounds(table["tile"].to_numpy())[:-1]
                if len(bounds) > 1:
                    yield func(table.slice(0, bounds[-1]), bounds)
                pending = table.slice(bounds[-1]).to_batches()
            if pending:
                table = pa.Table.from_batches(pending)
                yield func(table, np.array([0, table.num_rows]))

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def byte_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of ``values`` delimited by ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
