"""Distributed connected components using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, when

from aftercare.llm.staging import salted_join, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node) for a two-column edge list.

    The smallest node of each component is omitted. Each iteration points every node to its smallest neighbour's
    smallest neighbour and reattaches its other edges to those neighbours, so long paths shrink geometrically.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = edges.filter("node != parent")
    while True:
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("lowest"), count("*").alias("n_rows")
        )
        grandparents = parents.select(
            col("node").alias("parent"), col("lowest").alias("above")
        )
        joined = salted_join(
            salted_join(edges, grandparents, "parent", "node", "left"),
            parents,
            "node",
            "parent",
        )
        new_src = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("lowest")
        )
        new_dst = coalesce("above", "parent")
        endpoints = greatest(new_src, new_dst).alias("node"), least(
            new_src, new_dst
        ).alias("parent")
        has_changed = ((new_src != col("node")) | isnotnull("above")).alias("moved")
        next_edges = joined.filter(new_src != new_dst).select(*endpoints, has_changed)
        edges = materialize(
            next_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("parent").alias("component"))
        edges = edges.drop("moved")
