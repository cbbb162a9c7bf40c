"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.joins import lookup
from parcelscope.sources.scratch import materialize_to_parquet


def connected_components(df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another in the two-column edge list ``df``.

    A component is identified by one of its nodes. Each iteration maps every node to a representative, the node
    with the smallest hash among itself and its neighbours, and merges nodes that share one. The graph shrinks by
    a constant factor on average, so even a long chain needs only a logarithmic number of iterations. Neighbours
    of a high-degree node are reduced by a map-side minimum and never collected in a single task.
    """
    edges_df = _normalize_edges(df.toDF("a", "b"))
    components_df = edges_df.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    contractions = []
    while not edges_df.isEmpty():
        representatives_df = materialize_to_parquet(
            _min_hash_neighbours(edges_df, seed=len(contractions))
        )
        contractions.append(representatives_df)
        for endpoint in ("a", "b"):
            edges_df = (
                lookup(edges_df, representatives_df.toDF(endpoint, "name"), [endpoint])
                .withColumn(endpoint, F.col("name"))
                .drop("name")
            )
        edges_df = _normalize_edges(edges_df)

    for representatives_df in reversed(contractions):
        joined_df = lookup(
            representatives_df, components_df.toDF("name", "component"), ["name"]
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "name").alias("component")
        )
    return components_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges_df = edges_df.where(F.col("a") != F.col("b"))
    return materialize_to_parquet(
        non_loop_edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("smaller"),
        )
        .groupBy("node")
        .agg(F.min("smaller")["name"].alias("name"))
    )
