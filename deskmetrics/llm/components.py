"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.storage import new_run_folder, write_table


def _mark(edges: DataFrame) -> tuple:
    """Number and combined hash of distinct edges, to see whether a pass changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a``, ``b``) the smallest node it reaches.

    Returns ``node`` and ``component``; nodes without links are absent. Each pass hangs
    every node's neighbours, and then its own larger links, on the smallest node in sight.
    Paths at least halve, so a chain of n links needs about log n passes. Every pass is
    written to the shared folder, which cuts the lineage and survives lost executors.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_table(edges, f"{folder}/0")
    mark, turn = _mark(edges), 0
    while mark[0]:
        turn += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node keeps its link to the smallest neighbour below it and hands its other links over.
        large = large.where("a <> b")
        below = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(below, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b")).where("a <> b")
        after = write_table(small.union(below.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/{turn}")
        before, mark, edges = mark, _mark(after), after
        if mark == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
