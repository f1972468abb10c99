"""Revenue reports by mall and category over time.

Each report first aggregates sales to one row per dimension value and day or month, so window
partition sizes depend on the date range rather than the number of sales.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.functions.times import weekday_name
from tillstream.operators.sales import invoice_month, mall_days, sales, summarize_sales
from tillstream.schemas import PAYMENT_METHODS
from tillstream.sinks.tables import publish
from tillstream.sources.tables import read_table
from tillstream.workspace import resolve_output_dir

CUBE_DIMENSIONS = ("shopping_mall", "category", "payment_method", "month_start")

BASELINE_WEEKS = 8
MIN_BASELINE_DAYS = 4
ANOMALY_Z_SCORE = 3


def _sum_sales_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("sale_count", "units", "revenue")]


def mall_weekday_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Return sales totals and average revenue per trading day by mall and weekday."""
    return (
        mall_days(read_table(spark, tables, "shopping_history"))
        .groupBy(
            "shopping_mall", weekday_name(F.col("invoice_date")).alias("day_of_week")
        )
        .agg(*_sum_sales_metrics(), F.count("*").alias("trading_days"))
        .withColumn("revenue_per_day", F.col("revenue") / F.col("trading_days"))
    )


def mall_daily_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily revenue per mall with a seven-day moving average and a year-to-date total."""
    epoch_day = F.unix_date("invoice_date")
    window_7d = (
        Window.partitionBy("shopping_mall").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    window_ytd = Window.partitionBy("shopping_mall", F.year("invoice_date")).orderBy(
        epoch_day
    )
    return mall_days(read_table(spark, tables, "shopping_history")).select(
        "shopping_mall",
        "invoice_date",
        "revenue",
        (F.sum("revenue").over(window_7d) / 7).alias("average_7d"),
        F.sum("revenue").over(window_ytd).alias("year_to_date"),
    )


def category_monthly_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year ratios."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    category_window = Window.partitionBy("category").orderBy(month_index)

    def growth_ratio(months_ago: int) -> Column:
        previous = F.max("revenue").over(
            category_window.rangeBetween(-months_ago, -months_ago)
        )
        return F.col("revenue") / F.when(previous > 0, previous)

    sales_df = sales(read_table(spark, tables, "shopping_history"), "invoice_date")
    monthly = summarize_sales(sales_df, "category", invoice_month()).drop("units")
    return monthly.withColumns(
        {"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)}
    )


def shopping_sales_cube(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish a sales cube over mall, category, payment method and month (16 grouping sets).

    `rollup_mask` is a bitmask that distinguishes subtotals from actual nulls. The dimensions map
    to 8, 4, 2 and 1 respectively, and a bit is set when that dimension is rolled up.
    """
    sales_df = sales(read_table(spark, tables, "shopping_history")).select(
        "*", invoice_month()
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row 16 times.
    aggregated = summarize_sales(sales_df, *CUBE_DIMENSIONS)
    mask = F.grouping_id().cast("int").alias("rollup_mask")
    cube = aggregated.cube(*CUBE_DIMENSIONS).agg(mask, *_sum_sales_metrics())
    return publish(
        cube.select("rollup_mask", *aggregated.columns),
        f"{resolve_output_dir(spark, output)}/sales_cube",
    )


def mall_payment_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly revenue per mall, pivoted by payment method."""
    conditions = {
        name: F.col("payment_method").eqNullSafe(method)
        for name, method in PAYMENT_METHODS.items()
    }
    conditions["other"] = ~(
        conditions["cash"] | conditions["credit"] | conditions["debit"]
    )
    sales_df = sales(read_table(spark, tables, "shopping_history"), "invoice_date")
    return sales_df.groupBy("shopping_mall", invoice_month()).agg(
        F.count("*").alias("sale_count"),
        *(
            sum_or_zero(F.when(condition, F.col("total"))).alias(f"{name}_revenue")
            for name, condition in conditions.items()
        ),
        (F.count_if(conditions["cash"]) / F.count("*")).alias("cash_share"),
    )


def mall_revenue_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Detect daily revenue outliers per mall against the same weekday in the prior eight weeks."""
    daily_sales = mall_days(
        read_table(spark, tables, "shopping_history"), "shopping_mall"
    )
    max_date = daily_sales.agg(F.max("invoice_date")).scalar()

    # Exploding each day into the following weeks also generates rows for days with no sales.
    week_offset = F.col("weeks_on")
    baseline_revenue = F.when(week_offset > 0, F.col("revenue"))
    with_baseline = (
        daily_sales.withColumn(
            "weeks_on", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .withColumn("invoice_date", F.date_add("invoice_date", week_offset * 7))
        .filter(F.col("invoice_date") <= max_date)
        .groupBy("shopping_mall", "invoice_date")
        .agg(
            sum_or_zero(F.when(week_offset == 0, F.col("revenue"))).alias("revenue"),
            F.avg(baseline_revenue).alias("baseline_mean"),
            F.stddev_samp(baseline_revenue).alias("baseline_std"),
            (F.count(baseline_revenue) >= MIN_BASELINE_DAYS).alias("is_long_enough"),
            (F.min(baseline_revenue) < F.max(baseline_revenue)).alias("varies"),
        )
    )
    z_score = F.try_divide(
        F.col("revenue") - F.col("baseline_mean"), F.col("baseline_std")
    )
    return (
        with_baseline.withColumn("z_score", z_score)
        .filter(
            F.col("is_long_enough")
            & F.col("varies")
            & (F.abs("z_score") > ANOMALY_Z_SCORE)
        )
        .drop("is_long_enough", "varies")
    )
