"""Data profiling for flat tables: duplicates, null counts, types and summary statistics.

NaN is treated as missing throughout, matching pandas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from tillstream.functions.numbers import finite_or_null, sum_or_zero
from tillstream.operators.columns import filter_not_null
from tillstream.operators.quantiles import compute_exact_quantiles, value_counts

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _get_columns_of_type(table: DataFrame, data_type) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, data_type)
    ]


def _replace_nan_with_null(table: DataFrame) -> DataFrame:
    float_cols = _get_columns_of_type(table, FloatType | DoubleType)
    return table.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def _escape_text(text: Column) -> Column:
    for char in ("\\", "|"):
        text = F.replace(text, F.lit(char), F.lit(f"\\{char}"))
    return text


def _build_row_key(table: DataFrame) -> list[Column]:
    """Build a collision-free row key, concatenating string, integer and date columns.

    Shuffled rows use eight bytes per column and pad every string, so one concatenated string is
    much smaller. Delimiters are escaped, and the null sentinel cannot collide with a real value.
    """
    string_cols, other_cols = [], []
    for field in table.schema:
        value = F.col(field.name)
        if field.dataType == StringType():
            string_cols.append(_escape_text(value))
        elif isinstance(field.dataType, IntegralType):
            string_cols.append(value.cast("string"))
        elif isinstance(field.dataType, DateType):
            string_cols.append(F.unix_date(value).cast("string"))
        else:
            other_cols.append(value)
    return [
        *other_cols,
        F.concat_ws("|", *(F.coalesce(col, F.lit(r"\N")) for col in string_cols)),
    ]


def duplicate_count(table: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    key_counts = (
        _replace_nan_with_null(table)
        .groupBy(_build_row_key(table))
        .agg(F.count("*").alias("_copies"))
    )
    counts = key_counts.agg(
        sum_or_zero("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return counts.withColumn(
        "duplicate_rows", F.col("row_count") - F.col("distinct_rows")
    )


def _column_info_exprs(table: DataFrame, name: str) -> list[Column]:
    return [
        F.lit(name).alias("column_name"),
        F.lit(table.columns.index(name)).alias("position"),
        F.lit(table.schema[name].dataType.simpleString()).alias("data_type"),
        F.count(name).alias("non_null_count"),
        F.count("*").alias("row_count"),
    ]


def get_table_info(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and non-null count, in a single pass."""
    column_stats = [
        F.struct(*_column_info_exprs(table, name)) for name in table.columns
    ]
    return _aggregate_per_column(_replace_nan_with_null(table), column_stats)


def with_null_counts(table_info: DataFrame) -> DataFrame:
    """Add `null_count` and `null_share` to the result of `get_table_info`."""
    null_count = F.col("row_count") - F.col("non_null_count")
    return table_info.withColumns(
        {
            "null_count": null_count,
            "null_share": F.try_divide(null_count, F.col("row_count")),
        }
    )


def _get_numeric_and_date_columns(table: DataFrame) -> list[str]:
    return _get_columns_of_type(table, NumericType | DateType)


def _as_number(table: DataFrame, name: str) -> Column:
    """Cast finite numbers and dates (days since 1970-01-01) to double; anything else is null."""
    if name not in _get_numeric_and_date_columns(table):
        return F.lit(None).cast("double")
    is_date = name in _get_columns_of_type(table, DateType)
    return finite_or_null(
        (F.unix_date(name) if is_date else F.col(name)).cast("double")
    )


def _summary_stat_exprs(table: DataFrame, name: str) -> list[Column]:
    value = _as_number(table, name)
    is_date = name in _get_columns_of_type(table, DateType)
    return [
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean"),
        (F.lit(None).cast("double") if is_date else F.stddev_samp(value)).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def column_summary(table: DataFrame) -> DataFrame:
    """Combine `get_table_info`, null counts and `describe` (no quartiles) in one aggregation."""
    column_stats = [
        F.struct(*_column_info_exprs(table, n), *_summary_stat_exprs(table, n))
        for n in table.columns
    ]
    return with_null_counts(
        _aggregate_per_column(_replace_nan_with_null(table), column_stats)
    )


def quartiles(table: DataFrame) -> DataFrame:
    """Compute exact quartiles for each numeric and date column that has finite values."""
    numeric_df = table.select(
        [
            _as_number(table, name).alias(name)
            for name in _get_numeric_and_date_columns(table)
        ]
    )
    values = filter_not_null(
        numeric_df.unpivot([], None, "column_name", "value"), "value"
    )
    counts = value_counts(values, ["column_name"], F.col("value"))
    return compute_exact_quantiles(counts, ["column_name"], **QUARTILES).drop(
        "value_count"
    )


def describe(table: DataFrame) -> DataFrame:
    """Compute exact statistics per numeric and date column, with dates as days since 1970-01-01."""
    names = _get_numeric_and_date_columns(table)
    column_stats = [
        F.struct(F.lit(name).alias("column_name"), *_summary_stat_exprs(table, name))
        for name in names
    ]
    return (
        _aggregate_per_column(table, column_stats)
        .join(quartiles(table), "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def _aggregate_per_column(table: DataFrame, aggregates: list[Column]) -> DataFrame:
    return table.agg(F.array(*aggregates).alias("entries")).select(F.inline("entries"))
