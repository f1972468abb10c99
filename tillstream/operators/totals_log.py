"""Query an append-only log that stores every version of each running total."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_finite
from tillstream.operators.accounts import SOURCE_STATE_KEYS
from tillstream.operators.ordering import (
    sort_into_blocks,
    with_previous_row,
    with_running_sums,
)

# Batch ids reset when a writer loses its checkpoint, so sort by processing time first.
LOG_SORT_COLUMNS = ("processed_at", "batch_id")


def get_latest_versions(log: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest logged values and the `version_count` for each source and state."""
    versions = log.groupBy(*SOURCE_STATE_KEYS, *LOG_SORT_COLUMNS).agg(
        F.max(F.struct(*value_cols)).alias("values")
    )
    latest = versions.groupBy(*SOURCE_STATE_KEYS).agg(
        F.max(F.struct(*LOG_SORT_COLUMNS, "values")).alias("newest"),
        F.count("*").alias("version_count"),
    )
    flattened = latest.select(*SOURCE_STATE_KEYS, "newest.*", "version_count")
    return flattened.select(
        *SOURCE_STATE_KEYS, "values.*", *LOG_SORT_COLUMNS, "version_count"
    )


def assign_batch_runs(log: DataFrame) -> DataFrame:
    """Assign each logged batch a zero-based `run`. A new run starts when the batch id decreases."""
    batches = sort_into_blocks(
        log.select(*LOG_SORT_COLUMNS).distinct(), *LOG_SORT_COLUMNS
    )
    restart_flag = F.when(F.col("batch_id") < F.col("previous.batch_id"), 1).otherwise(
        0
    )
    batch_runs = with_running_sums(
        with_previous_row(batches, *LOG_SORT_COLUMNS),
        [],
        LOG_SORT_COLUMNS,
        run=restart_flag,
    )
    return batch_runs.select(*LOG_SORT_COLUMNS, "run")


def deduplicate_totals_with_runs(log: DataFrame) -> DataFrame:
    """One finite total per source, state and batch, with the `run` that wrote it.

    Retried rows collapse before the join, which leaves a batch one row per source and state.
    """
    finite_totals = log.filter(is_finite(F.col("total_sum_amount")))
    totals = finite_totals.groupBy(*SOURCE_STATE_KEYS, *LOG_SORT_COLUMNS).agg(
        F.max("total_sum_amount").alias("total_sum_amount")
    )
    return totals.join(assign_batch_runs(log), list(LOG_SORT_COLUMNS))


def get_closing_totals(totals: DataFrame, *period_cols: str) -> DataFrame:
    """Return the `closing_total` per source, state, run and any `period_cols`."""
    latest_total = F.max(F.struct(*LOG_SORT_COLUMNS, "total_sum_amount"))[
        "total_sum_amount"
    ]
    return totals.groupBy(*SOURCE_STATE_KEYS, "run", *period_cols).agg(
        latest_total.alias("closing_total")
    )
