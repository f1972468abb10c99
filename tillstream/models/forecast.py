"""A four-week forecast of each mall's daily revenue.

A single mall's daily revenue is noisy, so the forecast pools chain-wide data. It is the product of

- the mall's level: the mean of its own revenue over the last eight weeks and a pooled estimate
  (its share of the past year's revenue applied to the chain's last eight weeks);
- the chain's day-of-week factors over the past year;
- a seasonal factor that applies half of the chain's change over the same weeks a year earlier.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.numbers import sum_or_zero
from tillstream.models.holdout import last_training_day, report_quality
from tillstream.operators.sales import mall_days
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed, resolve_output_dir

HORIZON_DAYS = 28
RECENT_DAYS = 56
YEAR_DAYS = 364
MIN_TRADING_DAYS = 28

_MAX_SEASONAL_CHANGE = 0.5


def _revenue(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("revenue")))


def _revenue_by_weekday(condition: Column) -> Column:
    return F.array(
        *(_revenue(condition & (F.weekday("invoice_date") == day)) for day in range(7))
    )


def _chain_factors(train_df: DataFrame) -> tuple[float, list[float], float]:
    """Return the chain's recent share of annual revenue, weekday factors and seasonal factor."""
    age = F.col("age")
    totals = train_df.agg(
        _revenue(age < RECENT_DAYS).alias("recent"),
        _revenue_by_weekday(age < YEAR_DAYS).alias("weekdays"),
        _revenue(age.between(YEAR_DAYS - HORIZON_DAYS, YEAR_DAYS - 1)).alias(
            "horizon_last_year"
        ),
        _revenue(age.between(YEAR_DAYS, YEAR_DAYS + RECENT_DAYS - 1)).alias(
            "recent_last_year"
        ),
    ).first()
    year_total = sum(totals.weekdays)
    if year_total <= 0:
        return 0.0, [1.0] * 7, 1.0
    change = 0.0
    if totals.recent_last_year > 0:
        change = (
            totals.horizon_last_year
            / HORIZON_DAYS
            / (totals.recent_last_year / RECENT_DAYS)
            - 1
        )
    seasonal_factor = (
        1 + max(-_MAX_SEASONAL_CHANGE, min(_MAX_SEASONAL_CHANGE, change)) / 2
    )
    return (
        totals.recent / year_total,
        [7 * revenue / year_total for revenue in totals.weekdays],
        seasonal_factor,
    )


def forecast_revenue(daily_sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the four weeks after `cutoff` from the `mall_days` rows up to and including it.

    `baseline_revenue` is a naive baseline: the mean for that weekday over the last eight weeks.
    """
    age = F.col("age")
    train_df = daily_sales.withColumn(
        "age", F.datediff(F.lit(cutoff), "invoice_date")
    ).filter(age >= 0)
    recent_share, weekday_factors, seasonal_factor = _chain_factors(train_df)
    observed = _revenue(age < RECENT_DAYS)
    pooled = _revenue(age < YEAR_DAYS) * recent_share
    mall_stats = train_df.groupBy("shopping_mall").agg(
        F.count("*").alias("trading_days"),
        ((observed + pooled) / 2 / RECENT_DAYS).alias("level"),
        _revenue_by_weekday(age < RECENT_DAYS).alias("recent_weekdays"),
    )
    horizon = F.sequence(
        *(F.date_add(F.lit(cutoff), offset) for offset in (1, HORIZON_DAYS))
    )
    weekday = F.weekday("invoice_date")
    forecast = F.col("level") * F.lit(weekday_factors)[weekday] * seasonal_factor
    return (
        mall_stats.filter(F.col("trading_days") >= MIN_TRADING_DAYS)
        .withColumn("invoice_date", F.explode(horizon))
        .select(
            "shopping_mall",
            "invoice_date",
            F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
            (F.col("recent_weekdays")[weekday] / (RECENT_DAYS / 7)).alias(
                "baseline_revenue"
            ),
        )
    )


def mall_revenue_forecast(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest on the last four weeks, returning actual and forecast daily revenue per mall."""
    daily_sales = checkpointed(
        mall_days(read_table(spark, tables_dir, "shopping_history"), "shopping_mall")
    )
    join_keys = ["shopping_mall", "invoice_date"]
    backtest = checkpointed(
        forecast_revenue(
            daily_sales, last_training_day(daily_sales, "invoice_date", HORIZON_DAYS)
        )
        .join(daily_sales, join_keys, "left")
        .withColumn("actual_revenue", F.zeroifnull("revenue"))
    )
    actual = F.col("actual_revenue")
    metrics = [
        F.sqrt(F.avg((F.col(f"{name}_revenue") - actual) ** 2)).alias(f"{name}_rmse")
        for name in ("forecast", "baseline")
    ]
    report_quality(
        "Forecast errors", backtest.agg(*metrics), resolve_output_dir(spark, output_dir)
    )
    return backtest.select(*join_keys, "actual_revenue", "forecast_revenue")
