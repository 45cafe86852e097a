"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.scratch import ScratchDirectory
from wardlight.operators.joins import look_up


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Rewrite edges (`doc_id`, `other_id`) so each id points to the smallest id in its component.

    The smallest id has no row of its own. In each iteration, a vertex takes its smallest neighbour
    as its parent, shortcuts to its grandparent, and moves its other edges to the parents (Liu and
    Tarjan 2019). The edge count never grows, and path lengths halve with every iteration.
    """
    src, dst = F.col("doc_id"), F.col("other_id")
    oriented_cols = [
        F.greatest(src, dst).alias("doc_id"),
        F.least(src, dst).alias("other_id"),
    ]
    edges = edges.filter(src != dst).select(*oriented_cols)
    while True:
        parents = scratch.store(
            edges.groupBy("doc_id").agg(F.min(dst).alias("other_id"))
        )
        with_parents = look_up(edges, parents.toDF("doc_id", "parent"), ["doc_id"])
        with_parents = look_up(
            with_parents, parents.toDF("other_id", "other_parent"), ["other_id"]
        )
        src_parent = F.col("parent")
        dst_parent = F.col("other_parent")
        updated_edges = with_parents.select(
            F.when(dst == src_parent, src).otherwise(src_parent).alias("doc_id"),
            F.coalesce(dst_parent, dst).alias("other_id"),
            ((dst != src_parent) | dst_parent.isNotNull()).alias("has_moved"),
        )
        updated_edges = scratch.store(updated_edges.select(*oriented_cols, "has_moved"))
        if updated_edges.filter("has_moved").isEmpty():
            return parents
        edges = updated_edges.filter(src != dst).drop("has_moved")
