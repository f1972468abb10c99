"""Anomaly scoring for streaming orders, based on historical feature frequencies.

This is a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature of an order is
assigned to one of a fixed set of bins. Its score is the log ratio of the most frequent bin's count
to that bin's count, plus the distance to the nearest non-empty bin. The amount is scored against
both the product's median price and the distribution of all totals, and the higher score is used.
The order's score is the sum of its feature scores. A missing or invalid feature scores 0, since
such orders are handled by the quarantine.
"""

from contextlib import nullcontext
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.numbers import finite_or_null
from tillstream.models.holdout import latest_model_path, save_model
from tillstream.operators.columns import filter_not_null, with_computed_columns
from tillstream.operators.joins import LookupTable
from tillstream.operators.messages import decode_typed_orders
from tillstream.schemas import POSITION_COLUMNS, POSITION_DDL
from tillstream.sinks.stores import FolderStore, Store
from tillstream.sinks.versions import Batch
from tillstream.sources.tables import read_table
from tillstream.sources.topics import open_orders_archive
from tillstream.streaming.runner import (
    AVAILABLE_NOW,
    ORDERS_INTERVAL,
    start_foreach_batch,
)
from tillstream.workspace import cached, checkpointed, resolve_output_dir

FEATURES = ("amount", "quantity", "discount", "timing")
SCORES_SCHEMA = (
    f"{POSITION_DDL}, order_id bigint, {', '.join(f'{feature}_score double' for feature in FEATURES)}, "
    "anomaly_score double, main_trait string, is_anomaly boolean"
)

# An order is flagged if its score exceeds this quantile of historical scores.
THRESHOLD_QUANTILE = 0.995

_FIELDS = (
    "order_id",
    "created_at",
    "discount",
    "product_id",
    "quantity",
    "subtotal",
    "total",
)
_HISTOGRAMS = ("price", "total", "quantity", "discount", "timing")
_BINS = [f"{name}_bin" for name in _HISTOGRAMS]
_MAX_ABS_BIN = 40


def _bin(value: Column) -> Column:
    """Round a value to a zero-based bin index, clipping out-of-range values to the edge bins."""
    clipped = F.greatest(F.least(value, F.lit(_MAX_ABS_BIN)), F.lit(-_MAX_ABS_BIN))
    return F.when(value.isNotNull(), F.rint(clipped).cast("int") + _MAX_ABS_BIN)


def _with_bins(orders: DataFrame, median_prices: LookupTable) -> DataFrame:
    quantity = F.col("quantity").cast("double")
    discount = F.zeroifnull(finite_or_null(F.col("discount")))
    price_ratio = F.try_divide(_unit_price(), F.col("usual_price"))
    scaled_log_ratio = F.when(price_ratio <= 0, -_MAX_ABS_BIN).otherwise(
        4 * F.log(price_ratio)
    )
    return with_computed_columns(
        median_prices.join(orders, "left"),
        price_bin=_bin(scaled_log_ratio),
        total_bin=_bin(F.asinh(finite_or_null(F.col("total")))),
        quantity_bin=_bin(2 * F.asinh(quantity)),
        discount_bin=_bin(
            20 * F.try_divide(discount, finite_or_null(F.col("subtotal")))
        ),
        timing_bin=_bin(F.hour("created_at")),
    )


def _unit_price() -> Column:
    """Return the pre-discount unit price, since the discount is scored as a separate feature."""
    undiscounted = F.col("total") + F.zeroifnull(finite_or_null(F.col("discount")))
    return finite_or_null(F.try_divide(undiscounted, F.col("quantity")))


def _median_unit_prices(history: DataFrame) -> DataFrame:
    """Return each product's median unit price, using 1% buckets to limit memory for hot keys."""
    bucket = F.rint(100 * F.log(_unit_price())).alias("step")
    bucket_counts = (
        filter_not_null(history, "product_id").groupBy("product_id", bucket).count()
    )
    median = F.percentile("step", 0.5, F.col("count"))
    return bucket_counts.groupBy("product_id").agg(
        F.exp(median / 100).alias("usual_price")
    )


@dataclass(frozen=True)
class OrderAnomalyModel:
    """Median unit prices per product, scores per histogram bin, and the anomaly threshold."""

    usual_prices: LookupTable
    bin_scores: dict[str, list[float]]
    threshold: float

    @classmethod
    def learn(cls, history: DataFrame) -> Self:
        """Fit the model on typed historical orders."""
        median_prices = LookupTable(
            checkpointed(_median_unit_prices(history)), "product_id"
        )

        # Orders in the same bins score the same, so scan the history once and weight by count.
        joint_counts = checkpointed(
            _with_bins(history, median_prices).groupBy(_BINS).count()
        )
        unpivoted = joint_counts.toDF(*_HISTOGRAMS, "count").unpivot(
            "count", None, "trait", "bin"
        )
        bins = filter_not_null(unpivoted, "bin")
        histograms = {
            feature: np.zeros(2 * _MAX_ABS_BIN + 1) for feature in _HISTOGRAMS
        }
        for feature, bin_idx, n_orders in (
            bins.groupBy("trait", "bin").sum("count").collect()
        ):
            histograms[feature][bin_idx] += n_orders
        bin_scores = {
            feature: _rarity_scores(counts) for feature, counts in histograms.items()
        }

        rounded_score = F.ceil(sum(_feature_scores(bin_scores).values()) * 100) / 100
        threshold = joint_counts.agg(
            F.percentile(rounded_score, THRESHOLD_QUANTILE, F.col("count"))
        ).first()[0]
        return cls(median_prices, bin_scores, threshold or 0.0)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        prices = self.usual_prices.table
        prices.write.parquet(f"{path}/usual_prices")
        scores = [
            F.lit(values).alias(feature) for feature, values in self.bin_scores.items()
        ]
        scores_df = prices.sparkSession.range(1, numPartitions=1).select(scores)
        scores_df.withColumn("threshold", F.lit(self.threshold)).write.parquet(
            f"{path}/scores"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model version from `folder`."""
        path = latest_model_path(spark, folder)
        scores = spark.read.parquet(f"{path}/scores").first().asDict()
        threshold = scores.pop("threshold")
        median_prices = LookupTable(
            spark.read.parquet(f"{path}/usual_prices"), "product_id"
        )
        return cls(median_prices, scores, threshold)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add per-feature scores, their sum, the top feature and an anomaly flag to typed orders."""
        scores = _feature_scores(self.bin_scores)
        total = sum(scores.values())
        top_feature = F.greatest(
            *(
                F.struct(score.alias("score"), F.lit(feature).alias("trait"))
                for feature, score in zip(FEATURES, scores.values())
            )
        )
        summary_cols = {
            "anomaly_score": total,
            "main_trait": F.when(total > 0, top_feature["trait"]),
            "is_anomaly": total > self.threshold,
        }
        return (
            _with_bins(orders, self.usual_prices)
            .withColumns(scores | summary_cols)
            .drop(*_BINS)
        )


def _rarity_scores(counts: np.ndarray) -> list[float]:
    """Return the outlier score of each histogram bin, or all zeros for an empty histogram."""
    scores = np.log((counts.max() + 1) / (counts + 1))
    if counts.any():
        scores += np.abs(np.arange(len(counts))[:, None] - np.flatnonzero(counts)).min(
            axis=1
        )
    return scores.tolist()


def _feature_scores(bin_scores: dict[str, list[float]]) -> dict[str, Column]:
    scores = {
        name: F.zeroifnull(F.get(F.lit(np.array(bin_scores[name])), f"{name}_bin"))
        for name in _HISTOGRAMS
    }
    scores["amount"] = F.greatest(scores["price"], scores["total"])
    return {f"{feature}_score": scores[feature] for feature in FEATURES}


def start_order_scoring(
    messages: DataFrame,
    model: OrderAnomalyModel,
    score_store: Store,
    checkpoint: str,
    interval: str | None = ORDERS_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that scores each order message and appends to `score_store`."""
    orders = (
        decode_typed_orders(messages, *_FIELDS)
        .filter("is_object")
        .select(*POSITION_COLUMNS, *_FIELDS)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with nullcontext() if model.usual_prices.is_small else cached(batch_df):
            score_store.append(model.score(batch_df), batch)

    return start_foreach_batch(orders, write_batch, checkpoint, interval)


def order_anomaly_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each live order by how unusual its amount, quantity, discount and timing are."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = OrderAnomalyModel.learn(read_table(spark, tables_dir, "order_history"))
    save_model(spark, f"{output_dir}/model", model.save)
    score_store = FolderStore(spark, output_dir, "order_scores", SCORES_SCHEMA)
    messages = open_orders_archive(spark, tables_dir).stream()
    start_order_scoring(
        messages, model, score_store, f"{output_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return score_store.read()
