"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, min_by

from wearcast.functions.columns import seeded_hash
from wearcast.operators.joins import Dimension, lookup
from wearcast.session import materialize, drop_size_estimates


def connected_components(nodes: DataFrame, edges: DataFrame, id_col: str) -> DataFrame:
    """Label each node with the id of its connected ``component``, given edges ``(a, b)``.

    Uses randomized contraction: each iteration merges every node into the minimum of itself and
    its neighbours under a random order. This shrinks even a long chain by a constant factor, so
    the number of iterations is logarithmic (Bögeholz, Brand and Todor, 2020). The first iteration
    orders by id, which immediately collapses stars centred on their smallest id. Only nodes with
    edges take part; isolated nodes are read once, at the end.
    """
    edges = _normalize_edges(edges)
    iteration = 0
    labels_df = None
    while not edges.isEmpty():
        endpoints = array("a", "b")
        priority = seeded_hash("other", seed=iteration) if iteration else col("other")
        node_mapping = Dimension(
            edges.select(explode(endpoints).alias("node"), endpoints.alias("ends"))
            .select("node", explode("ends").alias("other"))
            .groupBy("node")
            .agg(min_by("other", priority).alias("merged")),
            ["node"],
        )
        if iteration:
            labels_df = materialize(
                _relabel_nodes(labels_df, "component", node_mapping)
            )
        else:
            labels_df = node_mapping.rows.toDF("member", "component")
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", node_mapping), "b", node_mapping)
        )
        iteration += 1
    if not iteration:
        return nodes.withColumn("component", col(id_col))
    joined_df = lookup(
        nodes,
        labels_df.select(col("member").alias(id_col), "component"),
        [id_col],
        "left",
    )
    return joined_df.withColumn("component", coalesce("component", id_col))


def _relabel_nodes(df: DataFrame, node_col: str, node_mapping: Dimension) -> DataFrame:
    joined_df = node_mapping.attach(df.withColumn("node", col(node_col)), "left")
    return joined_df.withColumn(node_col, coalesce("merged", "node")).drop(
        "node", "merged"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return drop_size_estimates(materialize(canonical_df.filter("a < b").distinct()))
