"""Projections and filters, written so that Catalyst plans them efficiently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression only once per row.

    Catalyst inlines a column's expression into every downstream filter that references it, which
    would parse a message once per condition. It does not push filters through a generator.
    """
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, F.inline(F.array(computed)))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to the scan."""
    for name in columns:
        rows = rows.filter(F.col(name).isNotNull())
    return rows
