"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more coordinate that makes all of them equally long; the highest inner
products are then the nearest neighbours, and the triangle inequality holds. Each vector is
keyed by its nearest pivot and its distance to it, and the sorted keys are packed into blocks,
so a block is an annulus around a pivot. A block of queries first looks into the annulus
nearest to it, which bounds the k-th score of each query. The search then widens to every
annulus that the triangle inequality can't rule out, and to no other.

The work is dealt out as pairs of blocks, never of vectors. A pair carries a copy of its queries to
the annulus, since there are fewer of them than of vectors. Copies of a vector are one entry
with its lowest ids, since only as many as the result has places can be in a result.

Vectors that are NULL, or hold NULL, NaN or infinite components, take no part; nor do NULL
ids. Missing components of shorter vectors count as 0. Repeated ids count once. Scores are
exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.tables import stored
from corvid.session import work_path

PIVOTS = 64  # bounded sample of vectors
BLOCK = 1024
SLACK = 1e-6  # relative, for rounding in distances

BLOCKS = "pivot int, low double, high double, ids array<bigint>, vectors array<double>, spans array<double>"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows whose lists are numpy arrays over the batch's own memory."""
    for i in range(batch.num_rows):
        row = {name: batch[name][i] for name in batch.schema.names}
        yield {name: v.values.to_numpy() if isinstance(v, pa.ListScalar) else v.as_py() for name, v in row.items()}


def _packer(pivots: np.ndarray, length2: float, queries: bool):
    """Rows (id, vector, pivot, distance), sorted, to blocks. ``spans`` has each query's distances."""
    width = pivots.shape[1] - 1

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(held)
        vectors = _matrix(rows["vector"], width)
        spans = _distances(vectors, pivots, length2, queries).ravel() if queries else np.zeros(0)
        return pa.RecordBatch.from_arrays(
            [rows["pivot"][:1], rows["distance"][:1], rows["distance"][-1:], pa.array([rows["id"].to_numpy()], pa.list_(pa.int64())),
             pa.array([vectors.ravel()]), pa.array([spans], pa.list_(pa.float64()))],
            ["pivot", "low", "high", "ids", "vectors", "spans"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of one pivot
        room, last = BLOCK, None
        for batch in batches:
            pivot, at = batch["pivot"].to_numpy(), 0
            while at < len(pivot):
                if held and (not room or pivot[at] != last):
                    yield block(held)
                    held, room = [], BLOCK
                last = pivot[at]
                to = min(at + room, int(np.searchsorted(pivot, last, "right")))
                held.append(batch.slice(at, to - at))
                room, at = room - (to - at), to
        if held:
            yield block(held)

    return pack


def _distances(rows: np.ndarray, pivots: np.ndarray, length2: float, queries: bool) -> np.ndarray:
    """To each pivot. The coordinate added to a query is 0."""
    added = np.zeros(len(rows)) if queries else np.sqrt(np.maximum(length2 - (rows ** 2).sum(1), 0))
    full = np.concatenate([rows, added[:, None]], 1)
    square = (full ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * full @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _keyed(vectors: DataFrame, pivots: np.ndarray, length2: float, queries: bool) -> DataFrame:
    width = pivots.shape[1] - 1

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = _distances(_matrix(batch["vector"], width), pivots, length2, queries)
            near = d.argmin(1) if len(d) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(near.astype(np.int32)),
                                              pa.array(d[np.arange(len(d)), near])], ["id", "vector", "pivot", "distance"])

    keyed = vectors.select("id", "vector").mapInArrow(key, "id bigint, vector array<double>, pivot int, distance double")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (keyed.repartitionByRange(parts, "pivot", "distance").sortWithinPartitions("pivot", "distance", "id")
            .mapInArrow(_packer(pivots, length2, queries), BLOCKS))


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, 1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)


def _bounder(k: int, width: int):
    """Joined rows of a query block and a vector block to the k-th best score of each query."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                scores = row["q_vectors"].reshape(-1, width) @ row["vectors"].reshape(-1, width).T
                yield pa.RecordBatch.from_arrays([pa.array([row["q"]]), pa.array([_kth_best(scores, k)])], ["q", "bounds"])

    return bound


def _scorer(k: int, width: int):
    """Joined rows of a query block and a vector block to the scores worth keeping: all those that
    reach the bound of their query and are among its k best here, ties to the lower id."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                scores = row["q_vectors"].reshape(-1, width) @ row["vectors"].reshape(-1, width).T
                query, place = np.nonzero(scores >= np.maximum(row["bounds"], _kth_best(scores, k))[:, None])
                ids, top = row["ids"][place], scores[query, place]
                order = np.lexsort((ids, -top, query))
                best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]  # ``query`` ascends
                yield pa.RecordBatch.from_arrays([pa.array(row["q_ids"][query[best]]), pa.array(ids[best]),
                                                  pa.array(top[best].astype(np.int64))], ["q_id", "id", "score"])

    return score


def _reaches(pivots: np.ndarray, length2: float, width: int):
    """Query blocks with their bounds to the range of distances, for each pivot, in which an
    annulus may hold a vector that reaches the bound of one of the queries."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                square = (row["q_vectors"].reshape(-1, width) ** 2).sum(1)
                radius = np.sqrt(np.maximum(square + length2 - 2 * row["bounds"], 0))
                radius = radius + SLACK * np.sqrt(square + length2) + SLACK
                spans = row["spans"].reshape(len(square), -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pivots), row["q"])), pa.array(np.arange(len(pivots), dtype=np.int32)),
                     pa.array((spans - radius[:, None]).min(0)), pa.array((spans + radius[:, None]).max(0))],
                    ["q", "pivot", "near", "far"])

    return reach


def usable(vector: Column) -> Column:
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``vectors`` (id, vector: array of whole
    numbers as double) that ``is_query`` marks, its ``k`` highest inner products with other
    rows, ties to the lower id. All rows are candidates."""
    spark = vectors.sparkSession
    base = work_path(spark, "exact-search")
    rows = stored(vectors.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(
        "id", "vector", is_query.alias("asks")).dropDuplicates(["id"]), f"{base}/rows")
    copy = Window.partitionBy("vector").orderBy("id")
    low_ids = rows.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= k + 1)
    distinct = low_ids.groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids"))
    distinct = stored(distinct, f"{base}/vectors")
    asking = rows.where("asks").groupBy("vector").agg(F.min("id").alias("id"))

    size = distinct.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if size[0] is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width, length2 = max(size[0], 1), float(size[1])
    sample = distinct.orderBy(F.xxhash64("id")).limit(PIVOTS).collect()
    drawn = _matrix(pa.array([r.vector for r in sample], pa.list_(pa.float64())), width)
    pivots = np.concatenate([drawn, np.sqrt(np.maximum(length2 - (drawn ** 2).sum(1), 0))[:, None]], 1)

    numbered = lambda df, path: df.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    numbered(_keyed(distinct, pivots, length2, False).drop("spans"), f"{base}/annuli")
    numbered(_keyed(asking, pivots, length2, True), f"{base}/queries")
    annuli = spark.read.parquet(f"{base}/annuli")
    queries = spark.read.parquet(f"{base}/queries").select(
        F.col("block").alias("q"), F.col("pivot").alias("q_pivot"), ((F.col("low") + F.col("high")) / 2).alias("middle"),
        F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), "spans")

    keys = annuli.select("block", "pivot", "low", "high")
    nearest = (queries.select("q", "q_pivot", "middle").join(keys, F.col("q_pivot") == F.col("pivot"))
               .groupBy("q").agg(F.min_by("block", F.abs((F.col("low") + F.col("high")) / 2 - F.col("middle"))).alias("block")))
    # A query whose pivot has no annulus can't occur (pivots are vectors), but copies may move.
    bounds = (queries.join(nearest, "q").join(annuli.select("block", "ids", "vectors"), "block")
              .select("q", "q_vectors", "ids", "vectors").mapInArrow(_bounder(k + 1, width), "q bigint, bounds array<double>"))
    open_ = F.transform("q_ids", lambda _: F.lit(float("-inf")))
    queries.join(bounds, "q", "left").withColumn("bounds", F.coalesce("bounds", open_)).write.parquet(f"{base}/bounded")
    bounded = spark.read.parquet(f"{base}/bounded")

    reach = bounded.select("q", "q_vectors", "spans", "bounds").mapInArrow(
        _reaches(pivots, length2, width), "q bigint, pivot int, near double, far double")
    meeting = reach.join(keys, "pivot").where("high >= near and low <= far").select("q", "block")
    scored = (meeting.join(bounded.select("q", "q_ids", "q_vectors", "bounds"), "q")
              .join(annuli.select("block", "ids", "vectors"), "block")
              .select("q_ids", "q_vectors", "bounds", "ids", "vectors")
              .mapInArrow(_scorer(k + 1, width), "q_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("q_id").orderBy(F.desc("score"), "id")
    scored = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    every = (scored.join(distinct.select("id", "ids"), "id").select("q_id", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", F.row_number().over(Window.partitionBy("q_id").orderBy(F.desc("score"), "vec_id")))
             .where(F.col("place") <= k + 1))
    askers = rows.where("asks").select("vector", F.col("id").alias("query_id")).join(
        asking.withColumnRenamed("id", "q_id"), "vector").select("query_id", "q_id")
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (askers.join(every, "q_id").where("query_id != vec_id").withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
