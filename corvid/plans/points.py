"""Point-file clustering jobs over a folder holding ``point_lines``.

Parameters follow the usual density-clustering defaults of this library: 15 nearest
neighbours (the point itself counted) and links up to radius 500 with clusters of at least 15 points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import clustering as clu
from corvid.operators import neighbors as nb
from corvid.session import work_path
from corvid.sources.files import parse_points, read_table

MIN_PTS = 15
EPS = 500.0
MIN_SIZE = 15


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, vec`` from the point file; unreadable lines are rejected."""
    return parse_points(read_table(spark, data_dir, "point_lines"), "line_no", "line", dim=2)


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.knn_join(points(spark, data_dir), MIN_PTS)


def _graph(spark: SparkSession, data_dir: str):
    knn = nb.knn_join(points(spark, data_dir), MIN_PTS)
    core = nb.core_distances(knn, min_pts=MIN_PTS)
    return knn, core


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir)[1]


def reachability_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    knn, core = _graph(spark, data_dir)
    return nb.reachability_edges(knn, core, "target")


def neighbors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour lists of the core points whose id is a multiple of 1000."""
    pts = points(spark, data_dir)
    ids = pts.select("id").where(F.col("id") % 1000 == 0)
    knn = nb.knn_join(pts, MIN_PTS, only=ids)
    return nb.neighbors_of(knn, nb.core_distances(knn, min_pts=MIN_PTS), ids)


def frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier of the visited set made of the points whose id is a multiple of 10."""
    knn, core = _graph(spark, data_dir)
    edges = nb.reachability_edges(knn, core, "target")
    visited = core.select("id").where(F.col("id") % 10 == 0)
    return nb.frontier(edges, visited)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    knn, core = _graph(spark, data_dir)
    return clu.density_clusters(knn, core, EPS, MIN_SIZE)


def cluster_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled point table (id, x, y, cluster) and return where each cluster lies and how
    large it is; noise, labelled -1, has a row of its own."""
    path = work_path(spark, "labelled-points")
    labels = density_clusters(spark, data_dir)
    (points(spark, data_dir).join(labels, "id").select("id", F.col("vec")[0].alias("x"), F.col("vec")[1].alias("y"), "cluster")
     .write.parquet(path))
    return clu.cluster_profile(spark.read.parquet(path))


# ----------------------------------------------------------------------------- SQL statements
# DuckDB dialect over a ``point_lines`` view; the neighbour oracle is brute force.

READ_POINTS_SQL = r"""
WITH t AS (SELECT line_no AS id, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS tok FROM point_lines)
SELECT id, list_transform(tok, lambda x: x::DOUBLE) AS vec FROM t
WHERE len(tok) = 2
  AND len(list_filter(tok, lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0"""

KNN_JOIN_SQL = f"""
WITH p AS ({READ_POINTS_SQL}),
d AS (SELECT a.id AS src, b.id AS dst,
             sqrt((a.vec[1] - b.vec[1]) * (a.vec[1] - b.vec[1]) + (a.vec[2] - b.vec[2]) * (a.vec[2] - b.vec[2])) AS dist
      FROM p a, p b)
SELECT src, dst, dist, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY dist, dst <> src, dst)::INT AS rank FROM d)
WHERE rank <= 15"""

CORE_DISTANCES_SQL = f"""
WITH k AS ({KNN_JOIN_SQL})
SELECT src AS id, max(CASE WHEN rank = 15 THEN dist END) AS core_dist,
       max(CASE WHEN rank = 15 THEN dist END) IS NOT NULL AS is_core
FROM k GROUP BY src"""

REACHABILITY_EDGES_SQL = f"""
WITH k AS ({KNN_JOIN_SQL}), c AS ({CORE_DISTANCES_SQL})
SELECT src, dst, CASE WHEN c.core_dist IS NOT NULL THEN greatest(c.core_dist, dist) END AS reach
FROM k LEFT JOIN c ON c.id = k.dst"""

NEIGHBORS_OF_SQL = f"""
WITH k AS ({KNN_JOIN_SQL}), c AS ({CORE_DISTANCES_SQL})
SELECT src AS id, list(dst ORDER BY rank) AS neighbors
FROM k WHERE src % 1000 = 0 AND src IN (SELECT id FROM c WHERE is_core) GROUP BY src"""

FRONTIER_SQL = f"""
WITH e AS ({REACHABILITY_EDGES_SQL})
SELECT dst AS id, min(reach) AS reach FROM e
WHERE src % 10 = 0 AND dst % 10 <> 0 GROUP BY dst"""
