"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from riskloom.session import checkpoint_df, materialise_as_table


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. In each iteration, a node takes its smallest neighbour as its
    parent. Its edge to the parent is redirected to the grandparent, and every other edge is
    redirected to the parents of its endpoints (based on Liu and Tarjan, 2019). Path lengths halve
    until each component is a star. Both sides of every join are materialised so that adaptive
    query execution can split the skewed partitions of a very large star.
    """
    edges_df = _orient_edges(df, *df.columns)
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, root, root, null) AS (member, below)"
        )
        parents_df = checkpoint_df(
            endpoints_df.groupBy("member")
            .agg(F.min("below").alias("parent"), count("*").alias("degree"))
            .filter(col("parent").isNotNull())
        )
        if parents_df.filter("degree > 1").isEmpty():
            return edges_df
        node_parents_df = parents_df.selectExpr("member AS node", "parent")
        root_parents_df = parents_df.selectExpr("member AS root", "parent AS next_root")
        joined_df = edges_df.join(node_parents_df, "node").join(
            root_parents_df, "root", "left"
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        edges_df = _orient_edges(joined_df, src, coalesce("next_root", "root"))


def _orient_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    edges_df = df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialise_as_table(edges_df.filter("node != root").distinct())
