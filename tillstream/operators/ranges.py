"""Compact range summaries of the ids or dates in a batch, used for data skipping."""

from bisect import bisect_left
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

_RANGES_PER_DOUBLING = 8


@dataclass(frozen=True)
class DisjointRanges:
    """Non-overlapping closed ranges (low, high) in ascending order."""

    bounds: list[tuple]

    @classmethod
    def covering(cls, df: DataFrame, col_name: str) -> Self:
        """Build up to about a thousand ranges covering all values of an integer or date column.

        Values are bucketed by their signed log distance from the median, so an old or outlying
        value gets its own range and does not force a scan of everything in between.
        """
        value = F.col(col_name)
        is_date = isinstance(df.schema[col_name].dataType, DateType)
        numeric_value = F.unix_date(value) if is_date else value
        median = df.agg(F.percentile_approx(numeric_value, 0.5, 100)).first()[0] or 0
        distance = numeric_value.cast("decimal(20, 0)") - median
        bucket = F.signum(distance) * F.ceil(
            _RANGES_PER_DOUBLING * F.log2(F.abs(distance) + 1)
        )
        bucket_bounds = (
            df.filter(value.isNotNull()).groupBy(bucket).agg(F.min(value), F.max(value))
        )
        return cls(sorted((low, high) for _, low, high in bucket_bounds.collect()))

    def __bool__(self) -> bool:
        return bool(self.bounds)

    def overlap(self, low, high) -> bool:
        """Return whether any range overlaps the closed interval [`low`, `high`]."""
        index = bisect_left(self.bounds, low, key=lambda bound: bound[1])
        return index < len(self.bounds) and self.bounds[index][0] <= high

    def hold(self, col_name: str) -> Column:
        """Build a predicate for values in any range that can be pushed down to the file scan."""
        if len(self.bounds) <= 1:
            return F.col(col_name).between(*self.bounds[0]) if self else F.lit(False)
        mid = len(self.bounds) // 2
        return DisjointRanges(self.bounds[:mid]).hold(col_name) | DisjointRanges(
            self.bounds[mid:]
        ).hold(col_name)
