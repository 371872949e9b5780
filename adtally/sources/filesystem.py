"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that the session can access.
"""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system, failing if ``target`` exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    paths = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in paths.splitlines())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a small file, failing if it exists. Text is written as UTF-8."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def unique_folder_path(parent: str, prefix: str, suffix: str) -> str:
    """Return a unique folder path, registered as owned by this process for ``remove_if_owned``."""
    path = f"{parent}/{prefix}-{uuid4().hex[:12]}-{suffix}"
    _own_folders.add(path)
    return path


def remove_if_owned(spark: SparkSession, folder: str, entry: str = "") -> None:
    """Delete a folder, or one entry in it, only if this process's ``unique_folder_path`` named it."""
    if folder in _own_folders:
        fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{entry}")
        fs.delete(hadoop_path, True)
        _own_folders.remove(folder)


class TemporaryFolder:
    """A uniquely named temporary folder, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._storage, self._location = _resolve_hadoop_path(spark, self.path)
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)
