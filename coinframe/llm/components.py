"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Every step points each node's neighbours to the smallest of them (first
    the larger neighbours, then the smaller ones), which halves long chains.
    Neighbourhoods are only ever reduced to their minimum, never gathered.
    Each step is written to the shared checkpoint folder.
    """
    path = work_dir(edges.sparkSession, "components")
    edges = _written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), f"{path}/0")
    for step in count(1):
        if _all_point_to_roots(edges):
            return edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("component")).distinct()
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = _written(small.select("e.*").where("a <> b"), f"{path}/{step}")


def _written(edges: DataFrame, path: str) -> DataFrame:
    """The distinct edges, written and read again."""
    edges.distinct().write.parquet(path)
    return edges.sparkSession.read.schema("a long, b long").parquet(path)


def _all_point_to_roots(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other neighbour, so that each component is a star around its smallest node."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller")), F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.smaller").alias("smaller"), F.count("*").alias("neighbours"))
    return nodes.where("smaller > 0 and neighbours > 1").count() == 0
