"""Atomic, versioned writes on plain files.

Spark's overwrite mode clears the target before writing, so a failed run leaves readers with no
data. Here every write goes to a new subfolder and becomes visible only when an empty commit
marker of the same name is created, which is also atomic on object stores::

    <root>/00000001-<token>-<label>/...
    <root>/_commits/00000001-<token>-<label>

Versions are immutable and deleted only on request. Each root supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.numeric import or_zero
from adtally.sources.filesystem import (
    create_file,
    exists,
    list_names,
    read_text,
    remove_if_owned,
    unique_folder_path,
)

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_MONTH_INDEX_FILE = "_months.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits during a write."""


class VersionedFolder:
    """A folder updated only through atomic commits of labelled versions."""

    # Subpath to delete when a version expires. The default deletes the whole version.
    _EXPIRING = ""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/_commits")

    def versions(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return [f"{self.root}/{name}" for name in self._commits()]

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return versions[-1]

    def parts(self, name: str, *, newest_only: bool = False) -> list[str]:
        """Return the existing paths of entry ``name`` in all versions, or only in the latest."""
        versions = self.versions()[-1:] if newest_only else self.versions()
        paths = (f"{version}/{name}" for version in versions)
        return [path for path in paths if exists(self.spark, path)]

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, oldest first, as a log of applied writes."""
        return [name.split("-", 2)[2] for name in self._commits()]

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without error."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        prior_commits = self._commits()
        version_number = (
            int(prior_commits[-1].partition("-")[0]) + 1 if prior_commits else 1
        )
        path = unique_folder_path(self.root, f"{version_number:08d}", label)
        yield path
        if self._commits() != prior_commits:
            raise ConcurrentWriteError(f"{self.root} changed during the write")
        create_file(self.spark, f"{self.root}/_commits/{path.rpartition('/')[2]}")

    def _needed(self, versions: list[str]) -> list[str]:
        """Return the versions whose files are required to read the last of ``versions``."""
        return versions[-1:]

    def _superseded(self, keep: int) -> list[str]:
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        versions = self.versions()
        retained_indices = range(len(versions))[-keep:]
        referenced = {
            path for i in retained_indices for path in self._needed(versions[: i + 1])
        }
        return [path for path in versions if path not in referenced]

    def obsolete(self, keep: int = 2) -> list[str]:
        """Return the folders that are safe to delete when retaining the latest ``keep`` versions."""
        paths = (
            f"{version}/{self._EXPIRING}".rstrip("/")
            for version in self._superseded(keep)
        )
        return [path for path in paths if exists(self.spark, path)]

    def expire(self, keep: int = 2) -> None:
        """Delete ``obsolete`` folders written by this process, leaving those from earlier runs."""
        for version in self._superseded(keep):
            remove_if_owned(self.spark, version, self._EXPIRING)


class _VersionedTable(VersionedFolder):
    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        super().__init__(spark, root)
        self.schema = schema


class SnapshotTable(_VersionedTable):
    """A Parquet table that is fully replaced on each write."""

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame before the first write."""
        return read_parquet(self.spark, self.schema, self.versions()[-1:])

    def replace(self, df: DataFrame, label: str = "run") -> None:
        """Replace the table's contents with ``df``, which may be derived from ``read()``."""
        with self.new_version(label) as path:
            df.select(self.schema.names).write.parquet(path)


def publish_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Replace the ``SnapshotTable`` at ``root`` with ``df`` and read it back."""
    table = SnapshotTable(df.sparkSession, root, df.schema)
    table.replace(df)
    return table.read()


class ChangeLogTable(_VersionedTable):
    """A merge-on-read Parquet table where a write appends only changes, regardless of table size.

    ``merge_fn`` reduces the unioned changes, numbered by ``change_no``, to the current rows. After
    ``max_changes`` writes the log is compacted, so reads never merge more than that many versions.
    """

    _EXPIRING = "rows"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_changes: int = 20,
    ) -> None:
        super().__init__(spark, root, schema)
        self._fold = merge_fn
        self._max_changes = max_changes

    def _needed(self, versions: list[str]) -> list[str]:
        newest_first = reversed(range(len(versions)))
        compacted_indices = (
            i for i in newest_first if exists(self.spark, f"{versions[i]}/_folded")
        )
        return versions[next(compacted_indices, 0) :]

    def _folded(self, versions: list[str], new_changes: DataFrame) -> DataFrame:
        stored_changes = (
            read_parquet(self.spark, self.schema, [f"{path}/rows"]) for path in versions
        )
        numbered = enumerate([*stored_changes, new_changes])
        changes = (
            df.withColumn("change_no", F.lit(change_no)) for change_no, df in numbered
        )
        return self._fold(reduce(DataFrame.unionByName, changes)).select(
            self.schema.names
        )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        empty_df = read_parquet(self.spark, self.schema, [])
        return self._folded(self._needed(self.versions()), empty_df)

    def add(
        self, changes: DataFrame, label: str = "run", **side_outputs: DataFrame
    ) -> None:
        """Commit ``changes`` atomically with any side outputs, which ``parts`` locates by name."""
        rows_df = changes.select(self.schema.names)
        active_versions = self._needed(self.versions())
        with self.new_version(label) as path:
            if len(active_versions) >= self._max_changes:
                rows_df = self._folded(active_versions, rows_df)
                create_file(self.spark, f"{path}/_folded")
            for name, df in {"rows": rows_df, **side_outputs}.items():
                df.write.parquet(f"{path}/{name}")


class MonthPartitionedTable(_VersionedTable):
    """A Parquet table partitioned by the month of ``date``; writes touch only affected partitions.

    Corrections and late-arriving rows affect recent dates, so most of the table is never rewritten.
    Each version's ``_months.json`` manifest maps every month to its folders, both old and new.
    """

    def _folders(self, versions: list[str]) -> dict[int, list[str]]:
        manifest_json = (
            read_text(self.spark, f"{versions[-1]}/{_MONTH_INDEX_FILE}")
            if versions
            else "{}"
        )
        return {int(month): names for month, names in json.loads(manifest_json).items()}

    def _needed(self, versions: list[str]) -> list[str]:
        partition_dirs = (
            name for names in self._folders(versions).values() for name in names
        )
        return [
            *versions[-1:],
            *(f"{self.root}/{name.partition('/')[0]}" for name in partition_dirs),
        ]

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally only for ``months`` (see ``collect_month_keys``)."""
        paths = [
            f"{self.root}/{name}"
            for month, names in self._folders(self.versions()).items()
            if months is None or month in months
            for name in names
        ]
        return read_parquet(self.spark, self.schema, paths)

    def replace_months(
        self, df: DataFrame, label: str = "run", also: Collection[int] = ()
    ) -> None:
        """Overwrite the month partitions present in ``df``, and clear any others in ``also``."""
        self._write(df, label, keep_earlier=False, emptied=also)

    def append(self, df: DataFrame, label: str = "run") -> None:
        """Append rows to their month partitions."""
        self._write(df, label, keep_earlier=True, emptied=())

    def _write(
        self, df: DataFrame, label: str, *, keep_earlier: bool, emptied: Collection[int]
    ) -> None:
        with_month = df.select(
            *self.schema.names, _month_partition_key().alias("month")
        )
        with self.new_version(label) as path:
            with_month.write.partitionBy("month").parquet(path)
            manifest = self._folders(self.versions()) | {month: [] for month in emptied}
            version = path.removeprefix(f"{self.root}/")
            for name in list_names(self.spark, path):
                if name.startswith("month="):
                    month = int(name.removeprefix("month="))
                    existing_dirs = manifest.get(month, []) if keep_earlier else []
                    manifest[month] = [*existing_dirs, f"{version}/{name}"]
            create_file(self.spark, f"{path}/{_MONTH_INDEX_FILE}", json.dumps(manifest))


def _month_partition_key() -> Column:
    return or_zero(F.year("date") * 100 + F.month("date"))


def collect_month_keys(df: DataFrame) -> set[int]:
    """Collect the distinct months in ``date`` as integers such as 202503; null dates map to 0."""
    return {row[0] for row in df.select(_month_partition_key()).distinct().collect()}


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Collection[str]
) -> DataFrame:
    """Read Parquet folders with the given schema, returning an empty DataFrame if given no paths."""
    if not paths:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).select(*null_columns).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
