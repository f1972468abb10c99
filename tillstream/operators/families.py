"""Product families inferred from consecutive purchases, as there is no product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import seconds
from tillstream.operators.columns import filter_not_null
from tillstream.operators.ordering import sort_into_blocks, with_previous_row
from tillstream.workspace import checkpointed

_SEQUENCE_COLUMNS = ("customer_id", "created_at", "product_id")


def find_family_roots(
    orders: DataFrame, max_gap_seconds: int | None = None
) -> DataFrame:
    """Map each `product_id` to the `root` product that identifies its family.

    Two products are neighbours when a customer orders them consecutively, within `max_gap_seconds`
    if given. Each product gets an edge to the neighbour it is paired with by the most customers,
    with ties broken by lowest id. Families are the connected components of this graph.
    """
    purchases = (
        filter_not_null(orders, *_SEQUENCE_COLUMNS)
        .select(*_SEQUENCE_COLUMNS)
        .distinct()
    )
    sorted_purchases = sort_into_blocks(purchases, *_SEQUENCE_COLUMNS)
    products = sorted_purchases.select("product_id").distinct()
    edges = products.join(
        _find_strongest_neighbours(sorted_purchases, max_gap_seconds),
        "product_id",
        "left",
    )
    return resolve_roots(edges.withColumn("parent", F.coalesce("parent", "product_id")))


def _find_strongest_neighbours(
    sorted_purchases: DataFrame, max_gap_seconds: int | None
) -> DataFrame:
    product = F.col("product_id")
    prev_product = F.col("previous.product_id")
    is_neighbour = (F.col("customer_id") == F.col("previous.customer_id")) & (
        product != prev_product
    )
    if max_gap_seconds is not None:
        is_neighbour &= F.col("created_at") - F.col("previous.created_at") <= seconds(
            max_gap_seconds
        )
    edge_weights = (
        with_previous_row(sorted_purchases, *_SEQUENCE_COLUMNS)
        .filter(is_neighbour)
        .groupBy(
            F.least(product, prev_product).alias("low"),
            F.greatest(product, prev_product).alias("high"),
        )
        .agg(F.count_distinct("customer_id").alias("strength"))
    )
    bidirectional_edges = edge_weights.select(
        "strength",
        F.stack(F.lit(2), "low", "high", "high", "low").alias(
            "product_id", "neighbour"
        ),
    )
    strongest_neighbour = F.min_by(
        "neighbour", F.struct(-F.col("strength"), "neighbour")
    )
    return bidirectional_edges.groupBy("product_id").agg(
        strongest_neighbour.alias("parent")
    )


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each product's `parent` to its root by pointer jumping, halving paths per iteration.

    Edge weights are symmetric and ties are broken by id, so a path can end only in a self-loop or
    a two-node cycle. In a cycle, the lower id becomes the root.
    """
    product = F.col("product_id")
    parent = F.col("parent")
    grandparent = F.col("grandparent")
    new_parent = F.when(grandparent == product, F.least(product, parent)).otherwise(
        grandparent
    )
    edges = checkpointed(edges)
    while True:
        parent_edges = edges.select(
            product.alias("parent"), parent.alias("grandparent")
        )
        edges = checkpointed(
            edges.join(parent_edges, "parent").select(
                product,
                new_parent.alias("parent"),
                (new_parent != parent).alias("moved"),
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.select(product, parent.alias("root"))
