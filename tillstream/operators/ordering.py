"""Row numbers, running sums and lag values over groups that are too large for one task.

A plain window sorts each group in one task. These operators work on blocks instead: contiguous
row ranges whose ids never decrease in sort order. Each block is processed independently, and
only one summary row per block passes through the cross-block window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import LookupTable
from tillstream.workspace import checkpointed

BLOCK_COLUMN = "_block"
_ROW_ID_COLUMN = "_row_id"
_CELL_COLUMN = "_cell"


def checkpoint_row_order(rows: DataFrame, block_id: Column | None = None) -> DataFrame:
    """Record the current row order as block and row ids. `block_id` defaults to the partition id.

    The result is checkpointed because recomputing it could change the block boundaries.
    """
    block_id = F.spark_partition_id() if block_id is None else block_id
    return checkpointed(
        rows.withColumns(
            {BLOCK_COLUMN: block_id, _ROW_ID_COLUMN: F.monotonically_increasing_id()}
        )
    )


def sort_into_blocks(rows: DataFrame, *sort_keys: str | Column) -> DataFrame:
    """Sort the rows into blocks of similar size, even if the leading sort keys are skewed."""
    return checkpoint_row_order(
        rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )


def _preceding_blocks_window(
    keys: Sequence[str], sort_key: str | Column = BLOCK_COLUMN
):
    return (
        Window.partitionBy(*keys)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_index(
    frozen: DataFrame,
    name: str,
    keys: Sequence[str] = (),
    block_order: str | Column = BLOCK_COLUMN,
) -> DataFrame:
    """Add a consecutive zero-based row index per group of `keys`, without sorting again.

    `frozen` is the output of `checkpoint_row_order` or `sort_into_blocks`. `block_order` may be
    any expression of `BLOCK_COLUMN`. It is evaluated once per block, not per row.
    """
    block_stats = frozen.groupBy(*keys, BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.min(_ROW_ID_COLUMN).alias("first_id")
    )
    preceding_count = F.coalesce(
        F.sum("size").over(_preceding_blocks_window(keys, block_order)), F.lit(0)
    )
    offsets = block_stats.select(
        *keys, BLOCK_COLUMN, (preceding_count - F.col("first_id")).alias("_shift")
    )
    # Without keys there is just one offset per partition to broadcast; with keys, measure the size.
    indexed = LookupTable(
        offsets, *keys, BLOCK_COLUMN, is_small=None if keys else True
    ).join(frozen)
    return indexed.withColumn(name, F.col(_ROW_ID_COLUMN) + F.col("_shift")).drop(
        BLOCK_COLUMN, _ROW_ID_COLUMN, "_shift"
    )


def with_running_sums(
    blocks: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[str | Column],
    **measures: Column
) -> DataFrame:
    """Add each measure's inclusive running sum per group; null until its first non-null value."""
    block_totals = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    preceding_sums = F.struct(
        *(
            F.sum(name).over(_preceding_blocks_window(keys)).alias(name)
            for name in measures
        )
    )
    # A struct key is null-safe, and lets the join and the following window share one shuffle.
    join_key = F.struct(*keys, BLOCK_COLUMN).alias(_CELL_COLUMN)
    offsets = block_totals.select(join_key, preceding_sums.alias("_carry"))
    rows = blocks.select("*", join_key).join(offsets, _CELL_COLUMN, "left")

    running_window = (
        Window.partitionBy(_CELL_COLUMN)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    offset = F.col("_carry")
    running_sums = {
        name: F.coalesce(F.col(name) + offset[name], name, offset[name])
        for name in measures
    }
    return rows.withColumns(running_sums).drop(_CELL_COLUMN, "_carry")


def with_previous_row(
    blocks: DataFrame, *sort_keys: str, among: Column | None = None
) -> DataFrame:
    """Add the struct `previous`, holding the preceding row's sort keys, or null if there is none.

    `blocks` is the output of `sort_into_blocks`. If `among` is given, use the nearest preceding
    row that meets that condition.
    """
    row = F.struct(*sort_keys) if among is None else F.when(among, F.struct(*sort_keys))
    # Hash partitioning on the block id would put several blocks in one task and leave others idle.
    partitioned = blocks.repartitionById(
        max(1, blocks.rdd.getNumPartitions()), BLOCK_COLUMN
    )
    preceding_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(_ROW_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lagged = partitioned.withColumn(
        "previous", F.last(row, ignorenulls=True).over(preceding_window)
    )

    # One row per partition, so this is small enough to broadcast.
    last_rows = blocks.groupBy(BLOCK_COLUMN).agg(F.max(row).alias("last_row"))
    block_predecessors = last_rows.select(
        BLOCK_COLUMN,
        F.max("last_row").over(_preceding_blocks_window([])).alias("_carry"),
    )
    lagged = lagged.join(F.broadcast(block_predecessors), BLOCK_COLUMN)
    return lagged.withColumn("previous", F.coalesce("previous", "_carry")).drop(
        "_carry"
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], sort_keys: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their one-based rank as `place`.

    Spark applies the limit on each input partition before the shuffle, so a skewed group sends at
    most `count` rows per partition to its final task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_keys))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)
