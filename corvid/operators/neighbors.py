"""Exact k nearest neighbours, core distances and reachability edges.

``knn_join`` never forms all pairs, however uneven the data. Points are cut into cells of a fixed
number of them, so cells are small where points are dense and one far point cannot stretch the
others' cells. Cells are grouped into a tree of bounding boxes. A point's k-th nearest fellow in its
own cell bounds its search: the tree is descended to the cells that lie within that bound, and only
their points are compared, block by block. A location counts with k of its points at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.text import number_rows
from corvid.session import cut_lineage

#: Boxes that have one parent in the tree of cells.
FAN_OUT = 64
#: Points in a cell, at least; a cell has up to twice as many.
CELL_SIZE = 512
#: Distances that a task holds at once.
BLOCK = 1 << 16
#: A relative margin that keeps rounding from leaving a cell out.
MARGIN = 1e-9


def knn_join(points: DataFrame, k: int = 15, id_col: str = "id", vec_col: str = "vec",
             only: DataFrame | None = None) -> DataFrame:
    """``src, dst, dist, rank``: for every point its k nearest points (itself included),
    ranked by (distance, dst != src, dst id). With ``only`` (id), just those points are
    searched for, among all. Coordinates must be finite and equally many.

    * The search runs over the k smallest ids of each location (a group limit, applied
      partially before the shuffle, so a hot location never gathers all of its ids).
    * A further point of a crowded location has those ids as neighbours, at distance 0.
    """
    spark = points.sparkSession
    pts = cut_lineage(points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")))
    by_loc = Window.partitionBy("vec").orderBy("id")
    few = cut_lineage(pts.withColumn("_r", F.row_number().over(by_loc)).where(F.col("_r") <= k))
    dim = few.select(F.size("vec")).first()
    if dim is None:
        return spark.createDataFrame([], "src bigint, dst bigint, dist double, rank int")
    if only is not None:
        pts = pts.join(only.select("id").distinct(), "id", "left_semi")
    asked = few.select("id") if only is None else few.select("id").join(pts.select("id"), "id", "left_semi")
    near = _nearest_points(few.select("id", "vec"), asked, k, dim[0])

    full = few.where(F.col("_r") == k).select("vec")
    own = few.join(full, "vec", "left_semi").groupBy("vec").agg(F.array_sort(F.collect_list("id")).alias("own"))
    crowd = pts.join(own, "vec").where(F.col("id") > F.col("own")[k - 1]).select(
        F.col("id").alias("src"), F.transform(F.slice("own", 1, k - 1), lambda x: F.struct(
            F.lit(0.0).alias("dist"), x.alias("dst"))).alias("near"))
    itself = F.array(F.struct(F.lit(0.0).alias("dist"), F.col("src").alias("dst")))
    lists = near.unionByName(crowd).select("src", F.posexplode(F.concat(itself, "near")).alias("pos", "n"))
    # The neighbour table feeds core distances, reachability and links several times
    # over; it is written once so those reads never redo the search.
    return cut_lineage(lists.select("src", F.col("n.dst").alias("dst"), F.col("n.dist").alias("dist"),
                                    (F.col("pos") + 1).cast("int").alias("rank")))


def location_cells(locs: DataFrame, size: int, dim: int) -> DataFrame:
    """``cell, members, low, high``: ``locs`` (id, vec) in cells of ``size`` to twice as many neighbouring
    ones (fewer only if there are fewer in all), with their bounding boxes.

    Each coordinate in turn cuts every cell made so far into equally many points, so that cells are
    boxes that hardly overlap."""
    n = locs.count()
    halvings = max((n // size).bit_length() - 1, 0)
    cells, done = locs.select("id", "vec", F.lit(0).cast("bigint").alias("cell")), 0
    for i in range(min(dim, halvings)):
        done += halvings // dim + (i < halvings % dim)
        numbered = number_rows(cells.withColumn("at", F.col("vec")[i]), ["cell", "at", "id"])
        cells = numbered.select("id", "vec", F.floor(F.col("position") * (1 << done) / n).cast("bigint").alias("cell"))
    return cells.groupBy("cell").agg(F.collect_list(F.struct("id", "vec")).alias("members"), *_box(
        [F.col("vec")[i] for i in range(dim)], [F.col("vec")[i] for i in range(dim)]))


def _box(low: list[Column], high: list[Column]) -> list[Column]:
    array = lambda columns, name: F.array(*columns).cast("array<double>").alias(name)
    return [array(map(F.min, low), "low"), array(map(F.max, high), "high")]


def _gap(a: str, b: str, dim: int) -> Column:
    """Distance between two boxes, 0 if they meet."""
    low_a, high_a, low_b, high_b = (F.col(f"{x}{side}") for x in (a, b) for side in ("low", "high"))
    apart = (F.greatest(low_b[i] - high_a[i], low_a[i] - high_b[i], F.lit(0.0)) for i in range(dim))
    return F.sqrt(reduce(Column.__add__, (x * x for x in apart), F.lit(0.0)))


def _coordinates(points: pa.StructArray, dim: int, name: str = "vec") -> np.ndarray:
    return points.field(name).flatten().to_numpy(zero_copy_only=False).reshape(len(points), dim)


def _squares(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Squared distances of the rows of ``a`` to those of ``b``, some rows at a time, each part with its first row."""
    step = max(BLOCK // len(b), 1)
    columns = [np.ascontiguousarray(b[:, i]) for i in range(b.shape[1])]
    for start in range(0, len(a), step):
        part = a[start:start + step]
        total = np.zeros((len(part), len(b)))
        for i, column in enumerate(columns):
            apart = part[:, i, None] - column
            apart *= apart
            total += apart
        yield start, total


def _reach(k: int, dim: int) -> Callable[..., Column]:
    """Each member's distance to its k-th nearest fellow in the cell, itself counted."""
    @F.arrow_udf("array<double>")
    def reach(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in batches:
            out = []
            for n in range(len(cells)):
                at = _coordinates(cells[n].values, dim)
                out.append(np.full(len(at), np.inf) if len(at) < k else np.concatenate(
                    [np.sqrt(np.partition(d, k - 1, axis=1)[:, k - 1]) for _, d in _squares(at, at)]))
            yield pa.array(out, pa.list_(pa.float64()))

    return reach


def _looks(dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each of a row's ``boxes``, those of its ``seekers`` that reach it."""
    def looks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seekers, boxes in zip(batch["seekers"], batch["boxes"]):
                seekers, boxes = seekers.values, boxes.values
                at, reach = _coordinates(seekers, dim), seekers.field("reach").to_numpy() * (1 + MARGIN)
                low, high = _coordinates(boxes, dim, "low"), _coordinates(boxes, dim, "high")
                there = []
                for n in range(len(boxes)):
                    apart = np.maximum(np.maximum(low[n] - at, at - high[n]), 0)
                    there.append(np.flatnonzero((apart * apart).sum(axis=1) <= reach * reach))
                ends = np.cumsum([0, *map(len, there)])
                yield pa.RecordBatch.from_arrays([boxes.field("parent"), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), seekers.take(pa.array(np.concatenate(there))))], ["parent", "seekers"])

    return looks


def _search(k: int, dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each of a row's ``seekers``, the k - 1 nearest other ones of its ``members`` within reach."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seekers, members in zip(batch["seekers"], batch["members"]):
                seekers, members = seekers.values, members.values
                src, reach = (seekers.field(x).to_numpy() for x in ("src", "reach"))
                ids, at = members.field("id").to_numpy(), _coordinates(members, dim)
                for start, squares in _squares(_coordinates(seekers, dim), at):
                    mine = slice(start, start + len(squares))
                    bound = (reach[mine] * (1 + MARGIN)) ** 2
                    row, col = np.divmod(np.flatnonzero(squares <= bound[:, None]), len(ids))
                    dist = np.sqrt(squares[row, col])
                    near = (dist <= reach[mine][row]) & (src[mine][row] != ids[col])
                    row, col, dist = row[near], col[near], dist[near]
                    order = np.lexsort((ids[col], dist, row))
                    order = order[np.arange(len(row)) - np.searchsorted(row, row) < k - 1]  # rows are in order already
                    ends = np.searchsorted(row[order], np.arange(len(squares) + 1)).astype(np.int32)
                    found = pa.StructArray.from_arrays([pa.array(dist[order]), pa.array(ids[col[order]])], ["dist", "dst"])
                    yield pa.RecordBatch.from_arrays([pa.array(src[mine]), pa.ListArray.from_arrays(pa.array(ends), found)], ["src", "near"])

    return search


def _nearest_points(points: DataFrame, asked: DataFrame, k: int, dim: int) -> DataFrame:
    """``src, near``: for each of ``asked`` (id) its k - 1 nearest others of ``points`` (id, vec), as
    ``dist, dst`` in this order."""
    cells = cut_lineage(location_cells(points, max(CELL_SIZE, 2 * k), dim))

    # A point's k-th nearest fellow in its own cell bounds how far its neighbours can be.
    seekers = cells.select("cell", F.explode(F.arrays_zip("members", _reach(k, dim)("members").alias("reach"))).alias("m")).select(
        "cell", F.col("m.members.id").alias("src"), F.col("m.members.vec").alias("vec"), F.col("m.reach").alias("reach"))
    seekers = cut_lineage(seekers.join(asked.withColumnRenamed("id", "src"), "src", "left_semi"))

    boxes = cells.select(F.col("cell").alias("node"), "low", "high")
    levels, count = [boxes], cells.count()
    while count > FAN_OUT:  # from the cells up to at most FAN_OUT boxes
        parent = F.floor(F.col("node") / FAN_OUT).alias("node")
        boxes = boxes.groupBy(parent).agg(*_box([F.col("low")[i] for i in range(dim)], [F.col("high")[i] for i in range(dim)]))
        levels.append(boxes)
        count = -(-count // FAN_OUT)

    # Down the tree: which cells may hold neighbours of a cell's seekers?
    reach = seekers.groupBy("cell").agg(F.max("reach").alias("reach"))
    open_ = cells.select("cell", F.col("low").alias("own_low"), F.col("high").alias("own_high")).join(reach, "cell")
    open_ = open_.withColumn("parent", F.lit(0).cast("bigint"))
    for number, level in enumerate(reversed(levels)):
        below = level.select("*", F.floor(F.col("node") / FAN_OUT).alias("parent"))
        below = F.broadcast(below) if number == 0 else below  # at most FAN_OUT rows
        open_ = (open_.join(below, "parent").where(_gap("own_", "", dim) <= F.col("reach") * (1 + MARGIN))
                 .select("cell", "own_low", "own_high", "reach", F.col("node").alias("parent"), "low", "high"))
        if number + 1 < len(levels):
            open_ = open_.drop("low", "high")
    # Each seeker looks only into those cells that its own bound reaches. Seekers of one cell go
    # together, so what is sent and compared is blocks, and only the nearest points come back.
    blocks = seekers.groupBy("cell").agg(F.collect_list(F.struct("src", "vec", "reach")).alias("seekers"))
    boxes = open_.groupBy("cell", F.floor(F.col("parent") / FAN_OUT ** 2)).agg(
        F.collect_list(F.struct("parent", "low", "high")).alias("boxes"))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # blocks are few bytes, but much work
    looks = blocks.join(boxes, "cell").select("seekers", "boxes").mapInArrow(
        _looks(dim), "parent bigint, seekers array<struct<src:bigint,vec:array<double>,reach:double>>").where(F.size("seekers") > 0).repartition(tasks, "parent")
    found = (looks.join(cells.select(F.col("cell").alias("parent"), "members"), "parent").select("seekers", "members")
             .mapInArrow(_search(k, dim), "src bigint, near array<struct<dist:double,dst:bigint>>"))
    return found.groupBy("src").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k - 1).alias("near"))


def core_distances(knn: DataFrame, n_points: DataFrame | None = None, min_pts: int = 15,
                   max_eps: float = math.inf) -> DataFrame:
    """``id, core_dist, is_core``: distance to the ``min_pts``-th neighbour (itself
    counted). With fewer than ``min_pts`` points in total no point is core."""
    ids = knn.select(F.col("src").alias("id")).distinct()
    kth = knn.where(F.col("rank") == min_pts).select(F.col("src").alias("id"),
                                                     F.col("dist").alias("core_dist"))
    core = ids.join(kth, "id", "left")
    if not math.isinf(max_eps):
        core = core.withColumn("core_dist", F.when(F.col("core_dist") <= max_eps, F.col("core_dist")))
    return core.withColumn("is_core", F.col("core_dist").isNotNull())


def reachability_edges(knn: DataFrame, core: DataFrame, mode: str = "target") -> DataFrame:
    """``src, dst, reach`` along every neighbour edge.

    ``target`` uses the core distance of the point reached, ``source`` that of the
    expanding point, ``mutual`` the larger of both; NULL when a needed core distance is
    missing.
    """
    c = core.select("id", "core_dist")
    e = (knn.join(c.select(F.col("id").alias("dst"), F.col("core_dist").alias("core_dst")), "dst", "left")
         .join(c.select(F.col("id").alias("src"), F.col("core_dist").alias("core_src")), "src", "left"))
    if mode == "target":
        need = [F.col("core_dst")]
    elif mode == "source":
        need = [F.col("core_src")]
    elif mode == "mutual":
        need = [F.col("core_src"), F.col("core_dst")]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    known = need[0].isNotNull()
    for x in need[1:]:
        known = known & x.isNotNull()
    reach = F.when(known, F.greatest(F.col("dist"), *need))
    return e.select("src", "dst", reach.alias("reach"))


def neighbors_of(knn: DataFrame, core: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, neighbors``: neighbour ids by rank for the core points listed in ``ids``."""
    wanted = ids.select(F.col("id").alias("src")).join(
        core.where("is_core").select(F.col("id").alias("src")), "src", "left_semi")
    edges = knn.join(wanted, "src", "left_semi")
    grouped = edges.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("rank", "dst"))).alias("l"))
    return grouped.select(F.col("src").alias("id"), F.transform("l", lambda x: x["dst"]).alias("neighbors"))


def frontier(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """``id, reach``: best reachability of each unvisited neighbour of the visited set."""
    v = visited.select(F.col("id").alias("src"))
    out = edges.join(v, "src", "left_semi").join(v.withColumnRenamed("src", "dst"), "dst", "left_anti")
    return out.groupBy(F.col("dst").alias("id")).agg(F.min("reach").alias("reach"))
