"""Exact order statistics without collecting a group's values in a single task.

Spark's exact `percentile` holds every distinct value of a group in one buffer. This module counts
each value, sums the counts into narrow buckets, and sorts only the few buckets that contain a
requested rank.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket spans about 0.1% of its values' magnitude, giving a few thousand per group at any scale.
_BUCKETS_PER_LOG_UNIT = 1024
_LOG_LOWER_BOUND = -750

RankFunction = Callable[[Column], Column]


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the `copies` of each finite `value` per group, as input to the functions below."""
    grouped = df.groupBy(*keys, value.cast("double").alias("value"))
    return grouped.agg(F.count("*").alias("copies"))


def _log_bucket_index(value: Column) -> Column:
    index = F.floor((F.log(F.abs(value)) - _LOG_LOWER_BOUND) * _BUCKETS_PER_LOG_UNIT)
    return F.when(value > 0, index).when(value < 0, -index).otherwise(0)


def compute_order_statistics(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return each group's `value_count` and the value at each named rank.

    Each rank function maps the group size to a zero-based position in ascending order.
    """
    group_size = F.col("value_count")
    bucket_key = F.struct(
        *keys, _log_bucket_index(F.col("value")).alias("range")
    ).alias("cell")
    values = counts.select(bucket_key, "value", "copies")
    group_keys = [F.col("cell")[key] for key in keys]

    group_window = Window.partitionBy(*group_keys)
    buckets = values.groupBy("cell").agg(F.sum("copies").alias("width"))
    buckets = buckets.withColumns(
        {
            "value_count": F.sum("width").over(group_window),
            "start": F.sum("width").over(group_window.orderBy("cell.range"))
            - F.col("width"),
        }
    )
    last_rank = F.col("start") + F.col("width") - 1
    contains_rank = (
        rank(group_size).between(F.col("start"), last_rank) for rank in ranks.values()
    )
    target_buckets = buckets.filter(reduce(operator.or_, contains_rank))

    running_count = F.col("start") + F.sum("copies").over(
        Window.partitionBy("cell").orderBy("value")
    )
    ranked = values.join(target_buckets, "cell").select(
        "cell.*", "value", group_size, running_count.alias("passed")
    )
    stat_exprs = [
        F.min(F.when(F.col("passed") > rank(group_size), F.col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.max(group_size).alias("value_count"), *stat_exprs
    )


def compute_exact_quantiles(
    counts: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's `value_count` n and quantiles, interpolated at rank p * (n - 1)."""

    def make_rank_fn(p: float, round_fn: RankFunction) -> RankFunction:
        return lambda group_size: round_fn((group_size - 1) * p)

    ranks = {
        f"{name}_low": make_rank_fn(p, F.floor) for name, p in probabilities.items()
    }
    ranks |= {
        f"{name}_high": make_rank_fn(p, F.ceil) for name, p in probabilities.items()
    }
    quantiles = []
    for name, p in probabilities.items():
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        fraction = (F.col("value_count") - 1) * p % 1
        quantiles.append((low + (high - low) * fraction).alias(name))
    return compute_order_statistics(counts, keys, ranks).select(
        *keys, "value_count", *quantiles
    )
