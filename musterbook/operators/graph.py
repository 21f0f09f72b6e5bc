"""Connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from musterbook.operators.aggregates import summarize
from musterbook.operators.joins import attach_aggregates, lookup
from musterbook.operators.shaping import explode_variants
from musterbook.sources.scratch import materialize


def build_shared_value_edges(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build edges (``node``, ``neighbour``) that connect all nodes sharing the same value.

    Each node is linked to the smallest node with that value, which takes one edge per node rather than one per pair.
    """
    linked_df = attach_aggregates(df, df, value_cols, neighbour=F.min(node_col))
    return linked_df.select(col(node_col).alias("node"), "neighbour").filter(
        col("node") != col("neighbour")
    )


def connected_components(
    nodes_df: DataFrame, key: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest ``key`` reachable over the undirected edges (``node``, ``neighbour``).

    Large-star and small-star steps alternate until every component is a star around its smallest node
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The iteration count is logarithmic
    in the length of the longest path, the edge count never grows, and no adjacency lists are collected.
    """
    oriented_df = edges_df.select(
        greatest("node", "neighbour").alias("high"),
        least("node", "neighbour").alias("low"),
    )
    edges_df = materialize(oriented_df.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    components_df = edges_df.select(
        col("high").alias(key), col("low").alias(output_col)
    )
    return lookup(nodes_df, components_df, key).withColumn(
        output_col, coalesce(output_col, key)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours_df = summarize(
        edges_df, ["high"], smallest=F.min("low")
    ).withColumnRenamed("high", "low")
    return lookup(edges_df, min_neighbours_df, "low").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    linked_df = attach_aggregates(edges_df, edges_df, "high", smallest=F.min("low"))
    relinked_node = when(col("low") == col("smallest"), col("high")).otherwise(
        col("low")
    )
    return linked_df.select(
        relinked_node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        explode_variants(
            {"node": col("high"), "is_leaf": lit(True)},
            {"node": col("low"), "is_leaf": lit(False)},
        )
    )
    degrees_df = summarize(
        endpoints_df, ["node"], degree=count("*"), is_leaf=bool_or("is_leaf")
    )
    return degrees_df.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
