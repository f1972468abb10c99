"""Range partitioning with boundaries computed once, from the key column alone.

`orderBy` and `repartitionByRange` compute their boundaries with an extra scan of all input
columns, and repeat that scan for every action.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_PARTITION_COLUMN = "_part"

# Smaller partitions are not worth the overhead of a separate task and file.
MIN_PART_ROWS = 50_000

# Balances partition sizes to within a few percent, capped at Spark's maximum sketch size.
_SKETCH_SIZE_PER_PARTITION = 100
_MAX_SKETCH_SIZE = 65_535


@dataclass(frozen=True)
class RangePartitioner:
    """Partitioner on the bigint column `key`, with `values` as ascending inclusive upper bounds.

    Every key maps to a partition, and partition ids never decrease as keys increase. Data that
    changed after the boundaries were computed is therefore still ordered, only less balanced.
    """

    key: str
    values: list[int]

    @classmethod
    def measured(cls, rows: DataFrame, key: str, ranges_per_partition: int = 1) -> Self:
        """Compute the given number of balanced ranges per shuffle partition; fewer for small data."""
        num_ranges = ranges_per_partition * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sketch = F.kll_sketch_agg_bigint(
            key, min(num_ranges * _SKETCH_SIZE_PER_PARTITION, _MAX_SKETCH_SIZE)
        )
        ranks = F.lit([index / num_ranges for index in range(num_ranges)])
        quantiles = F.when(
            F.count(key) > 0, F.kll_sketch_get_quantile_bigint(sketch, ranks)
        )
        # Build one sketch per core, so the merge task does not grow with the input.
        keys = rows.select(key).coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        )
        row_count, boundaries = keys.agg(F.count(key), quantiles).first()
        if not row_count:
            return cls(key, [])
        step = math.ceil(num_ranges * MIN_PART_ROWS / row_count)
        return cls(key, boundaries[step::step])

    def is_hot(self) -> Column:
        """Flag rows whose key spans more than one range and so appears as a repeated boundary."""
        hot_keys = {
            boundary
            for boundary, next_boundary in pairwise(self.values)
            if boundary == next_boundary
        }
        return F.col(self.key).isin(sorted(hot_keys))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add each row's zero-based partition id as `RANGE_PARTITION_COLUMN` and shuffle by it."""
        boundaries = F.lit(self.values)
        key = F.col(self.key)
        rows = rows.withColumn(RANGE_PARTITION_COLUMN, F.lit(0))
        # Binary search for the number of boundaries below the key.
        for power in reversed(range(len(self.values).bit_length())):
            candidate_id = F.col(RANGE_PARTITION_COLUMN) + 2**power
            exceeds_boundary = F.get(boundaries, candidate_id - 1) < key
            rows = rows.withColumn(
                RANGE_PARTITION_COLUMN,
                F.when(exceeds_boundary, candidate_id).otherwise(
                    F.col(RANGE_PARTITION_COLUMN)
                ),
            )
        return rows.repartitionById(len(self.values) + 1, RANGE_PARTITION_COLUMN)
