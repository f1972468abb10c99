"""File operations missing from the DataFrame API, on any file system Spark is configured for."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/tillstream-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising an error on failure."""
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def fingerprint(spark: SparkSession, path: str) -> list[tuple]:
    """List (name, size, mtime) for a file or each folder entry; empty if the path is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(
        (s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in statuses
    )


def _parent(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0] or "."


class WrittenFolder:
    """A folder written by the current run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/_pending-{uuid4().hex}"

    def publish_as(self, path: str) -> None:
        """Rename the folder, usually to its final, visible path."""
        rename(self._spark, self.path, path)
        self.path = path

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def write_once(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> WrittenFolder | None:
    """Write a folder atomically, or do nothing and return None if it already exists.

    `write` populates a hidden staging folder that is then renamed, so readers never see partial
    output and a crash requires no cleanup. Like Spark's streaming checkpoints, this requires a
    file system with atomic rename.
    """
    if exists(spark, folder):
        return None
    staged = WrittenFolder(spark, _parent(folder))
    try:
        write(staged.path)
        staged.publish_as(folder)
    except Exception:
        staged.remove()
        raise
    return staged


class ReplaceableFolder:
    """A folder at a fixed path that is fully overwritten on each write.

    New output is staged before it is published, so an interrupted run leaves the last good output,
    or at worst none, and never blocks the next run. The previous output is deleted if this instance
    wrote it. Otherwise it is moved to a hidden sibling folder named `_replaced-...`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._written: WrittenFolder | None = None

    def replace(self, write: Callable[[str], object]) -> None:
        """Call `write` on a staging folder, then replace this folder with it."""
        staged = WrittenFolder(self._spark, _parent(self.path))
        previous = self._written
        try:
            write(staged.path)
        except Exception:
            staged.remove()
            raise
        if previous:
            previous.remove()
        elif exists(self._spark, self.path):
            rename(
                self._spark, self.path, f"{_parent(self.path)}/_replaced-{uuid4().hex}"
            )
        staged.publish_as(self.path)
        self._written = staged
