"""Joins that handle skewed keys."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tillstream.workspace import cached

_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

# A key with at least 1/N of the rows is hot and gets salted, so there are at most N hot keys.
_HOT_KEY_DIVISOR = 1000
_HASH_ROW_BYTES = 16


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * _SIZE_UNITS[unit]


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a flat table's measured size is within the session's broadcast threshold.

    Spark's own estimate is based on compressed file sizes and can be far too high or too low.
    """
    row_bytes = F.lit(8 * (1 + len(table.columns)))
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_broadcast_threshold(table.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys with null-safe equality: null matches null, as in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[int, list[int]]:
    """Return the row count and the hashes of hot keys, in one pass with bounded memory."""
    hashes = df.select(F.xxhash64(*keys).alias("_key"))
    row_count, top_keys = hashes.agg(
        F.count("*"), F.expr(f"approx_top_k(_key, {_HOT_KEY_DIVISOR})")
    ).first()
    min_count = max(_get_shuffle_partitions(df), row_count / _HOT_KEY_DIVISOR)
    return row_count, [key for key, count in top_keys if count >= min_count]


def _salt_hot_rows(df: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    """Assign each hot row a `_salt` derived from its input partition id.

    Unlike a hash, the partition id can separate identical rows. Unlike a random number, it stays
    the same when a task is retried.
    """
    return df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )


def _replicate_hot_rows(df: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    """Replicate each hot row once per `_salt` value."""
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to spread their facts over all tasks.

    Only the rows of `table` with hot keys are replicated. `facts` is evaluated more than once, so
    cache it if it is expensive to compute.
    """
    key_hash = F.xxhash64(*keys)
    num_salts = _get_shuffle_partitions(facts)
    row_count, hot_hashes = _find_hot_keys(facts, keys)
    if row_count * _HASH_ROW_BYTES <= _get_broadcast_threshold(facts.sparkSession):
        # Prefilter with a semi join so that a small fact set does not shuffle the whole table.
        fact_hashes = F.broadcast(facts.select(key_hash.alias("_key")))
        table = table.join(fact_hashes, key_hash == F.col("_key"), "left_semi")
    salted_sides = _salt_hot_rows(
        facts, key_hash.isin(hot_hashes), num_salts
    ), _replicate_hot_rows(table, key_hash.isin(hot_hashes), num_salts)
    return null_safe_join(*salted_sides, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """A lookup table that uses a broadcast join if it is small enough, otherwise a shuffle join.

    Join keys must have the same types on both sides, and null matches null. As a context manager,
    it keeps the table cached across micro-batches. A large table is then partitioned and sorted
    once, with its hot keys salted, so no batch shuffles it again.
    """

    def __init__(self, table: DataFrame, *keys: str, is_small: bool | None = None):
        self.keys = keys
        self.is_small = can_broadcast(table) if is_small is None else is_small
        self.table = table
        self._layout: list[str] = []
        self._repeated: list[int] = []

    def __enter__(self) -> Self:
        if self.is_small:
            self.table.persist()
            return self
        self._layout, self._repeated = list(self.keys), self._repeated_keys()
        if self._repeated:
            self._layout.append("_salt")
            salt = F.pmod(
                F.hash(*self.table.columns, F.spark_partition_id()),
                _get_shuffle_partitions(self.table),
            )
            salt = F.when(self._has_key_in(self._repeated), salt).otherwise(0)
            self.table = self.table.withColumn("_salt", salt)
        self.table = self.table.repartition(*self._layout).sortWithinPartitions(
            *self._layout
        )
        # Spark uses a cache's partitioning and sort order only once it is materialized.
        self.table.persist().count()
        return self

    def __exit__(self, *_exc_info) -> None:
        self.table.unpersist()

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Add the table's non-key columns to the facts, with an inner or a left join."""
        if self.is_small:
            return null_safe_join(facts, F.broadcast(self.table), self.keys, how)
        if not self._layout:
            # Without the hint, Spark could still broadcast the table based on its compressed size.
            return salted_join(facts, self.table.hint("merge"), self.keys, how)

        # Join facts with hot or null keys to a small subset, and the rest to the partitioned table.
        is_isolated = self._has_key_in(
            set(_find_hot_keys(facts, self.keys)[1]) - set(self._repeated)
        )
        for key in self.keys:
            is_isolated |= F.col(key).isNull()
        isolated_lookup = LookupTable(
            self.table.filter(is_isolated).drop("_salt"), *self.keys
        )
        isolated_result = isolated_lookup.join(facts.filter(is_isolated), how)
        return isolated_result.unionByName(
            self._join_layout(facts.filter(~is_isolated), how)
        )

    @contextmanager
    def joined(self, batch: DataFrame, how: str = "inner") -> Iterator[DataFrame]:
        """Yield the result of `join`, caching the batch if needed so it is computed only once."""
        with nullcontext() if self.is_small else cached(batch):
            yield self.join(batch, how)

    def _repeated_keys(self) -> list[int]:
        return _find_hot_keys(self.table, self.keys)[1]

    def _has_key_in(self, hashes) -> Column:
        return F.xxhash64(*self.keys).isin(list(hashes))

    def _join_layout(self, facts: DataFrame, how: str) -> DataFrame:
        if not self._repeated:
            return facts.join(self.table, self._layout, how)
        is_salted = self._has_key_in(self._repeated)
        replicated = _replicate_hot_rows(
            facts, is_salted, _get_shuffle_partitions(self.table)
        )
        joined = replicated.join(
            self.table.withColumn("_found", F.lit(True)), self._layout, how
        )
        return joined.filter(F.col("_found") | ~is_salted).drop("_salt", "_found")
