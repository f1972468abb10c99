"""Mutable Parquet tables that support full overwrite, partition overwrite or upsert by key.

Each change is written as a new version alongside the old ones, so readers never see a partially
written table and a failed job leaves the last good state in place.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import files
from tillstream.operators.joins import null_safe_join
from tillstream.operators.ranges import DisjointRanges
from tillstream.sinks.versions import Batch, Version, VersionLog


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.log = VersionLog(spark, path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given paths, including the `version` partition column."""
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("version", "string")
        )
        if paths:
            reader.option("basePath", self.path)
        return reader.parquet(*paths)


class ReplaceableTable(_VersionedTable):
    """A table that batch jobs overwrite, optionally partitioned by the `divided_by` column.

    Rows are shuffled by that column before they are written. Disable `rebalance` if the input
    partitions are already evenly sized and each contains only a few values of that column.
    """

    WRITERS_PER_PARTITION = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        divided_by: str | None = None,
        rebalance: bool = True,
    ):
        super().__init__(spark, path, schema)
        self.divided_by = divided_by
        self.rebalance = rebalance

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, batch or Batch(), since=0)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` and keep all others."""
        if not self.divided_by:
            raise ValueError(f"{self.path} is not divided into partitions")
        self._write(df, Batch(), since=None)

    def read(self) -> DataFrame:
        """Read the current rows. Filtering on the partition column prunes the other partitions."""
        paths = [version.path for version in self.log.live()]
        if self.divided_by:
            latest_by_partition = {
                name: path
                for path in paths
                for name in files.list_folder(self.spark, path)
            }
            paths = [f"{path}/{name}" for name, path in latest_by_partition.items()]
        return self._scan(paths).select(self.schema.names)

    def _write(self, df: DataFrame, batch: Batch, since: int | None) -> None:
        if self.log.holds(batch):
            return
        if self.divided_by and self.rebalance:
            # Salting spreads a skewed partition across tasks, and rebalancing splits any that are
            # still too large. Without the shuffle, every task would write a file to every partition.
            salted_df = df.withColumn(
                "_salt", F.spark_partition_id() % self.WRITERS_PER_PARTITION
            )
            df = salted_df.hint("rebalance", self.divided_by, "_salt").drop("_salt")
        writer = df.write.partitionBy(self.divided_by) if self.divided_by else df.write
        self.log.add(batch, writer.parquet, since)


def publish(
    df: DataFrame, path: str, divided_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = ReplaceableTable(df.sparkSession, path, df.schema, divided_by, rebalance)
    table.replace(df)
    return table.read()


class KeyedTable(_VersionedTable):
    """A table with one row per key, including null keys, that a stream upserts its batches into.

    `combine` reduces rows with the same key to one and must be associative. By default, the row
    from the latest batch is kept.

    Merge cost scales with the batch size, not the table size. A batch is compacted with the latest
    versions as long as they are small or similarly sized, which limits write amplification. Large
    versions are not rewritten but merged on read until `compact` is called. Files are sorted by
    key, so a range read on the first key column skips the files that cannot match.
    """

    SMALL_BYTES = 4 * 2**20
    MAX_FOLD_BYTES_PER_CORE = 64 * 2**20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(keys)
        self._combine = combine or self._latest_wins
        self._file_spans: dict[str, list] = {}

    def merge(self, df: DataFrame, batch: Batch) -> None:
        """Upsert rows by key. Merging the same batch again is a no-op."""
        if self.log.holds(batch):
            return
        versions_to_compact, total_bytes = self._worth_folding()
        incoming_df = df.select(*self.schema.names, F.lit("newest").alias("version"))
        existing_df = self._scan([version.path for version in versions_to_compact])
        merged_df = self._combine(existing_df.unionByName(incoming_df))
        if total_bytes > self.SMALL_BYTES:
            merged_df = merged_df.repartitionByRange(*self.keys)
        self._write(
            merged_df,
            batch,
            since=versions_to_compact[0].since if versions_to_compact else None,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`, combined by key."""
        combined_df = self._combine(df.withColumn("version", F.lit("newest")))
        self._write(combined_df.repartitionByRange(*self.keys), Batch(), since=0)

    def compact(self) -> None:
        """Compact all versions into one to speed up reads. Do not call while a stream is merging."""
        self.replace(self.read())

    def read(
        self, only: DataFrame | None = None, within: DisjointRanges | None = None
    ) -> DataFrame:
        """Read current rows, optionally filtered to the keys in `only` or a first key `within` ranges."""
        live_versions = self.log.live()
        if within is None:
            df = self._scan([version.path for version in live_versions])
        else:
            df = self._scan(self._files_within(live_versions, within)).filter(
                within.hold(self.keys[0])
            )
        if only is not None:
            df = null_safe_join(df, only.select(*self.keys), self.keys, "left_semi")
        return (self._combine(df) if len(live_versions) > 1 else df).select(
            self.schema.names
        )

    def _write(self, df: DataFrame, batch: Batch, since: int | None) -> None:
        # Deleting superseded versions is deferred by one write to give readers a batch to finish.
        self.log.remove_superseded()
        sorted_df = df.select(self.schema.names).sortWithinPartitions(*self.keys)
        self.log.add(batch, sorted_df.write.parquet, since)

    def _worth_folding(self) -> tuple[list[Version], int]:
        """Return the latest versions to compact and their total size in bytes.

        Versions are selected while each is small or at most twice the total size of the newer ones.
        """
        max_bytes = (
            self.MAX_FOLD_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        selected, total_bytes = [], 0
        for version in reversed(self.log.live()):
            size = files.size_in_bytes(self.spark, version.path)
            if total_bytes + size > max_bytes or (
                selected and size > max(self.SMALL_BYTES, 2 * total_bytes)
            ):
                break
            selected = [version, *selected]
            total_bytes = total_bytes + size
        return (
            (selected, total_bytes)
            if len(selected) > 1 or total_bytes <= self.SMALL_BYTES
            else ([], 0)
        )

    def _files_within(
        self, live_versions: list[Version], ranges: DisjointRanges
    ) -> list[str]:
        """Prune files by the min/max of the first key, cached because versions are immutable."""
        cached_stats, self._file_spans, paths = self._file_spans, {}, []
        for path in (version.path for version in live_versions):
            if (
                path not in cached_stats
                and files.size_in_bytes(self.spark, path) <= self.SMALL_BYTES
            ):
                paths.append(path)
                continue
            if path not in cached_stats:
                key = F.col(self.keys[0])
                by_file = (
                    self._scan([path])
                    .filter(key.isNotNull())
                    .groupBy("_metadata.file_name")
                )
                cached_stats[path] = by_file.agg(F.min(key), F.max(key)).collect()
            self._file_spans[path] = cached_stats[path]
            paths += [
                f"{path}/{name}"
                for name, *bounds in cached_stats[path]
                if ranges.overlap(*bounds)
            ]
        return paths

    def _latest_wins(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest = F.max_by(F.struct(*value_columns), "version").alias("latest")
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")


def open_summing_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a keyed table that merges rows by summing each non-key column."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        value_columns = [name for name in table.schema.names if name not in keys]
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    table = KeyedTable(spark, path, schema, keys, sum_by_key)
    return table
