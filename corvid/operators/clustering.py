"""Density clustering: connected components and cluster labels.

* ``connected_components`` alternates large-star and small-star rounds (Kiveris et al.,
  SoCC 2014) as DataFrame joins and aggregates, checkpointing every round; it needs
  O(log n) rounds and labels each component by its lowest id.
* ``density_clusters`` has no sequential step and suits inputs of any size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import cut_lineage


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id, component``: undirected components, named by their lowest id."""
    e = cut_lineage(_canonical(edges, src, dst))
    for round_no in count():
        # Large star: attach every larger neighbour to the smallest id around a node.
        sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        low = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        # m <= u < v, so (m, v) is already ordered; repeats are removed by the small star.
        large = sym.where(F.col("v") > F.col("u")).join(low, "u").select(
            F.col("m").alias("a"), F.col("v").alias("b"))
        # Small star: attach a node and its smaller neighbours to the smallest of them.
        low2 = large.groupBy("b").agg(F.min("a").alias("m"))
        joined = large.join(low2, "b")
        small = _canonical(
            joined.select(F.col("a").alias("x"), F.col("m").alias("y")).unionByName(
                joined.select(F.col("b").alias("x"), F.col("m").alias("y"))), "x", "y")
        e = cut_lineage(small)
        # Converged when every component is a star around its lowest id: no centre is
        # also a leaf and every leaf hangs off exactly one centre. Stars are left as they
        # are by further rounds, so the check starts with the second round.
        if round_no == 0:
            continue
        shared = e.select(F.col("a").alias("x")).join(e.select(F.col("b").alias("x")), "x", "left_semi")
        multi = e.groupBy(F.col("b").alias("x")).count().where(F.col("count") > 1).select("x")
        if shared.unionByName(multi).isEmpty():
            labels = e.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
                e.select(F.col("a").alias("id"), F.col("a").alias("component"))).distinct()
            return (nodes.select("id").distinct().join(labels, "id", "left")
                    .withColumn("component", F.coalesce("component", "id")))


def density_clusters(knn: DataFrame, core: DataFrame, eps: float, min_size: int) -> DataFrame:
    """``id, cluster``: components of dense neighbour links, small ones as noise.

    p and q are linked when q is a neighbour of p and max(core(p), core(q), dist) <= eps.
    """
    c = core.select("id", "core_dist")
    links = (knn.join(c.select(F.col("id").alias("src"), F.col("core_dist").alias("cs")), "src")
             .join(c.select(F.col("id").alias("dst"), F.col("core_dist").alias("cd")), "dst")
             .where(F.greatest("cs", "cd", "dist") <= eps)
             .where(F.col("cs").isNotNull() & F.col("cd").isNotNull())
             .select("src", "dst"))
    comp = connected_components(core.select("id"), links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        "id", F.when(F.col("size") >= min_size, F.col("component")).otherwise(F.lit(-1))
        .cast("bigint").alias("cluster"))


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """``cluster, n_points``, centre and extent for each label of ``labelled`` (id, x, y, cluster)."""
    return labelled.groupBy("cluster").agg(
        F.count("*").alias("n_points"), F.avg("x").alias("center_x"), F.avg("y").alias("center_y"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y"))
