"""Identity resolution: link the user ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.kernels import collapse_edges
from clickledger.operators.salting import join_salted
from clickledger.operators.skew import join_lookup
from clickledger.operators.staging import NULL_SENTINEL
from clickledger.sources.workspace import checkpoint, checkpoint_to_parquet

EDGES_PER_TASK = 1_000_000


def stitch_user_identities(raw_events: DataFrame) -> DataFrame:
    """Map each uid with a conversion to a person: a connected component of uids linked by shared conversions.

    Reads raw events, because a row without a timestamp still establishes a link. Each uid is linked only to
    the minimum uid of its conversion, so the edge count is linear rather than quadratic in a conversion's uids.
    """
    links = (
        raw_events.filter(
            F.col("uid").isNotNull() & (F.col("conversion_id") != NULL_SENTINEL)
        )
        .select("uid", "conversion_id")
        .distinct()
    )
    min_uids = links.groupBy("conversion_id").agg(F.min("uid").alias("parent"))
    edges = checkpoint(
        join_lookup(links, min_uids, ["conversion_id"]).select(
            F.col("uid").alias("node"), "parent"
        )
    )
    # Count each conversion only for its minimum uid to avoid double counting within a person.
    conversion_counts = edges.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("parent")).alias("conversions")
    )
    users = conversion_counts.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("uid"),
        F.coalesce("parent", "node").alias("person_uid"),
        "conversions",
    )
    person_totals = users.groupBy("person_uid").agg(
        F.count("*").alias("person_uids"),
        F.sum("conversions").alias("person_conversions"),
    )
    return join_lookup(users.drop("conversions"), person_totals, ["person_uid"])


def with_person_ids(touchpoints: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace each click's ``user_id`` with its resolved person id, so that downstream reports count persons."""
    id_type = touchpoints.schema["user_id"].dataType
    id_mapping = identities.filter(F.col("uid") != F.col("person_uid")).select(
        F.col("uid").cast(id_type).alias("user_id"), F.col("person_uid").cast(id_type)
    )
    return (
        join_salted(touchpoints, id_mapping, ["user_id"], "left")
        .withColumn("user_id", F.coalesce("person_uid", "user_id"))
        .drop("person_uid")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of undirected (node, parent) edges, returning one row per non-root node.

    ``parent`` is the root, the component's minimum node. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), which halve long chains and never add edges. Before each iteration, every task collapses
    its own edges like a map-side combiner; larger partitions, up to ``edges_per_task``, need fewer iterations.
    """
    edges = edges.filter(F.col("node") != F.col("parent"))
    while True:
        edges = checkpoint_to_parquet(edges)
        edges = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = checkpoint_to_parquet(
            edges.mapInArrow(collapse_edges, "node long, parent long")
        )
        if _is_forest_of_stars(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "parent", "parent", "node").alias("node", "neighbour")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrise_edges(edges)
    min_nodes = symmetric_edges.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("parent")
    )
    larger_neighbours = symmetric_edges.filter(F.col("neighbour") > F.col("node"))
    return (
        join_lookup(larger_neighbours, min_nodes, ["node"])
        .select(F.col("neighbour").alias("node"), "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_lookup(edges, min_nodes, ["node"])
        .select(child_node.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )
