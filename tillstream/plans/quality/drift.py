"""Detect drift between live sales and the historical data used to build reports and models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.messages import decode_shopping
from tillstream.operators.sales import age_band, price_band
from tillstream.plans.quality.labels import SHOPPING_LABEL_COLUMNS
from tillstream.sources.tables import read_table, read_text_table

# A population stability index (PSI) at or above this conventional threshold warrants investigation.
DRIFT_THRESHOLD = 0.1

# Additive smoothing keeps the PSI finite when a value appears in only one dataset.
_SMOOTHING = 0.5


def _unpivot_features(lines: DataFrame, is_live: bool) -> DataFrame:
    bands = {"age_band": age_band(), "price_band": price_band()}
    features = lines.select(
        *SHOPPING_LABEL_COLUMNS,
        *(band.cast("string").alias(name) for name, band in bands.items())
    )
    return features.unpivot([], None, "trait", "value").withColumn(
        "is_live", F.lit(is_live)
    )


def compute_feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the population stability index per feature between historical and live invoice lines.

    Null is treated as its own value, so a field that a producer stops sending appears as drift. If
    either dataset is empty, `stability_index` and `has_drifted` are null.
    """
    values = _unpivot_features(history, is_live=False).union(
        _unpivot_features(live, is_live=True)
    )
    counts = values.groupBy("trait", "value").agg(
        F.count_if(~F.col("is_live")).alias("before"),
        F.count_if("is_live").alias("now"),
    )

    def share(count_column: str) -> Column:
        smoothed_count = F.col(count_column) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("trait"))

    psi_term = (share("now") - share("before")) * F.log(share("now") / share("before"))
    by_feature = counts.withColumn("shift", psi_term).groupBy("trait")
    psi = F.when((F.sum("before") > 0) & (F.sum("now") > 0), F.sum("shift"))
    return by_feature.agg(
        F.sum("before").alias("history_rows"),
        F.sum("now").alias("live_rows"),
        F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("now") == 0).alias("vanished_values"),
        psi.alias("stability_index"),
        (psi >= DRIFT_THRESHOLD).alias("has_drifted"),
    )


def shopping_feed_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the topic's label, age and price distributions with historical invoice lines."""
    messages = read_text_table(spark, tables, "shopping_messages")
    live = decode_shopping(messages, *SHOPPING_LABEL_COLUMNS, "age", "price").filter(
        "is_object"
    )
    return compute_feature_drift(read_table(spark, tables, "shopping_history"), live)
