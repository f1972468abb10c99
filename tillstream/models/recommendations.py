"""Product recommendations based on product families.

A product's score for a customer is its buyer count times the customer's affinity for its family:
a small base affinity common to all customers, plus the customer's share of the family's purchases.

Within a family, and across the families a customer never bought from, scores therefore follow
popularity. The best unpurchased products are thus at the top of the customer's family rankings
or of the overall ranking, so the exact top ten can be found without scoring the whole catalogue.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.models.holdout import last_training_day, report_quality
from tillstream.operators.columns import filter_not_null
from tillstream.operators.families import find_family_roots
from tillstream.operators.joins import LookupTable, can_broadcast, null_safe_join
from tillstream.operators.ordering import sort_into_blocks, with_row_index
from tillstream.sinks.tables import publish
from tillstream.sources.tables import read_table
from tillstream.workspace import (
    checkpointed,
    resolve_output_dir,
    materialize_to_parquet,
)

HOLDOUT_DAYS = 90
NUM_RECOMMENDATIONS = 10

# Pseudo-counts, in purchases: the first sets the base affinity, and the second is added to each
# family's total so that one order from a tiny family does not dominate the scores.
BASE_PURCHASES = 5
FAMILY_SMOOTHING = 50

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def _rank_products(products: DataFrame) -> DataFrame:
    """Rank products by buyer count within each `family` and overall (null `family`)."""
    family = F.explode(F.array("root", F.lit(None))).alias("family")
    exploded = products.select("product_id", "buyers", family)
    family_totals = exploded.groupBy("family").agg(F.sum("buyers").alias("purchases"))
    sort_keys = ("family", F.desc("buyers"), "product_id")
    blocks = sort_into_blocks(
        null_safe_join(exploded, family_totals, ["family"]), *sort_keys
    )
    return checkpointed(with_row_index(blocks, "rank", ["family"]))


def _generate_candidates(purchases: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the top ten unpurchased products of each ranking a customer has bought from."""
    is_small = can_broadcast(rankings)
    purchased_ranks = LookupTable(rankings, "product_id", is_small=is_small).join(
        purchases
    )
    # Purchases are distinct per customer and product, so even the guest account has at most two
    # rows per catalogue product. All later steps reuse this partitioning.
    customer_families = purchased_ranks.repartition("customer_id").groupBy(
        "customer_id", "family"
    )
    customer_families = customer_families.agg(
        F.collect_list("rank").alias("taken"), F.count("*").alias("owned")
    )
    unpurchased_ranks = F.array_except(
        F.sequence(F.lit(0), F.col("owned") + NUM_RECOMMENDATIONS), "taken"
    )
    candidates = customer_families.withColumn(
        "rank", F.explode_outer(F.slice(unpurchased_ranks, 1, NUM_RECOMMENDATIONS))
    )
    return LookupTable(rankings, "family", "rank", is_small=is_small).join(
        candidates.drop("taken")
    )


def build_recommendations(orders: DataFrame) -> DataFrame:
    """Return each customer's recommended and baseline products, with `place` and `score`.

    The first ten places are the recommendations. `is_bestseller` flags the popularity baseline:
    the ten unpurchased products with the most buyers, regardless of `place`.
    """
    purchases = checkpointed(orders.select(_CUSTOMER_PRODUCT_KEYS).distinct())
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = checkpointed(buyer_counts.join(find_family_roots(orders), "product_id"))

    is_overall = F.col("family").isNull()
    base_affinity = BASE_PURCHASES / (products.agg(F.sum("buyers")).first()[0] or 1)
    family_affinity = F.col("owned") / (F.col("purchases") + FAMILY_SMOOTHING)
    score = F.col("buyers") * (
        base_affinity + F.when(is_overall, 0.0).otherwise(family_affinity)
    )
    candidates = _generate_candidates(purchases, _rank_products(products)).groupBy(
        _CUSTOMER_PRODUCT_KEYS
    )
    scored = candidates.agg(
        F.max(score).alias("score"), F.bool_or(is_overall).alias("is_bestseller")
    )

    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = scored.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(
        (F.col("place") <= NUM_RECOMMENDATIONS) | F.col("is_bestseller")
    )


def product_recommendations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recommend ten unpurchased products per customer and count hits in the 90-day holdout."""
    output = resolve_output_dir(spark, output)
    orders = filter_not_null(
        read_table(spark, tables, "order_history"),
        *_CUSTOMER_PRODUCT_KEYS,
        "created_at",
    )
    cutoff_date = last_training_day(orders, "created_at", HOLDOUT_DAYS)
    is_training = F.col("created_at").cast("date") <= cutoff_date

    ranked = materialize_to_parquet(build_recommendations(orders.filter(is_training)))
    is_recommended = F.col("place") <= NUM_RECOMMENDATIONS
    hits = ranked.join(
        orders.filter(~is_training).select(_CUSTOMER_PRODUCT_KEYS).distinct(),
        _CUSTOMER_PRODUCT_KEYS,
    ).agg(
        F.count_if(is_recommended).alias("model_hits"),
        F.count_if("is_bestseller").alias("baseline_hits"),
    )
    report_quality("Recommendation hits", hits, output)
    recommended = ranked.filter(is_recommended).select(
        "customer_id", "place", "product_id", "score"
    )
    return publish(recommended, f"{output}/recommendations")
