"""Approximate reports using fixed-size sketches, for data too large for exact aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import finite_or_null
from tillstream.operators.columns import filter_not_null
from tillstream.operators.profile import QUARTILES
from tillstream.operators.sales import invoice_month, line_total
from tillstream.sinks.tables import publish
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed, resolve_output_dir

# The relative rank error of a quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 5000

# Log2 of the number of sketch entries, giving a standard error of about 0.8%.
SKETCH_BITS = 14


def shopping_quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return exact min/max and approximate quartiles of age, quantity, price and total per mall."""
    columns = ("age", "quantity", "price", "total")
    lines = read_table(spark, tables, "shopping_history").withColumn(
        "total", line_total()
    )
    numeric_df = lines.withColumns(
        {name: finite_or_null(F.col(name).cast("double")) for name in columns}
    )
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.percentile_approx(
                name, list(QUARTILES.values()), QUARTILE_ACCURACY
            ).alias("found"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    per_mall = numeric_df.groupBy("shopping_mall").agg(
        F.array(*summaries).alias("summaries")
    )
    stats = per_mall.select("shopping_mall", F.inline("summaries")).filter(
        F.col("value_count") > 0
    )
    quartiles = [
        F.col("found")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return stats.select(
        "shopping_mall",
        "column_name",
        "value_count",
        "min_value",
        *quartiles,
        "max_value",
    )


def _shopper_hash() -> Column:
    # Hash the ID because sketches ignore empty strings, and an empty ID still counts as a shopper.
    return F.xxhash64("customer_id")


def shopper_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of shoppers and an exact row count per mall and month."""
    valid_lines = filter_not_null(lines, "customer_id", "shopping_mall", "invoice_date")
    return valid_lines.groupBy("shopping_mall", invoice_month()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(_shopper_hash(), SKETCH_BITS).alias("sketch"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct shoppers per mall-month, mall, month and overall."""
    grain = F.lit(["mall_month", "mall", "month", "all"])[F.grouping_id()]
    rollups = sketches.cube("shopping_mall", "month_start").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("shoppers"),
    )
    return rollups.select(
        "grain", "shopping_mall", "month_start", "row_count", "shoppers"
    )


def distinct_shoppers_approx(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish sketches per mall and month, and return distinct shopper estimates with rollups."""
    sketches = shopper_sketches(read_table(spark, tables, "shopping_history"))
    return roll_up_sketches(
        publish(sketches, f"{resolve_output_dir(spark, output)}/shopper_sketches")
    )


def mall_overlap_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the shopper overlap for each pair of malls.

    Each mall is first aggregated into one theta sketch, so comparison cost is independent of the
    number of shoppers. Exactly one comparison is made per output row.
    """
    lines = read_table(spark, tables, "shopping_history")
    mall_sketches = checkpointed(
        filter_not_null(lines, "customer_id", "shopping_mall")
        .groupBy("shopping_mall")
        .agg(F.theta_sketch_agg(_shopper_hash(), SKETCH_BITS).alias("sketch"))
    )
    following_window = Window.orderBy("shopping_mall").rowsBetween(
        1, Window.unboundedFollowing
    )
    mall_pairs = mall_sketches.select(
        F.col("shopping_mall").alias("mall_a"),
        F.collect_list("shopping_mall").over(following_window).alias("later_malls"),
    ).select("mall_a", F.explode("later_malls").alias("mall_b"))
    sketch_pairs = mall_pairs.join(mall_sketches.toDF("mall_a", "a"), "mall_a").join(
        mall_sketches.toDF("mall_b", "b"), "mall_b"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return sketch_pairs.select(
        "mall_a",
        "mall_b",
        F.least(intersection_size, union_size).alias("shared_shoppers"),
        union_size.alias("either_shoppers"),
    )
