"""Hard negatives for contrastive training, by an inverted multi-index.

An anchor's positives are the rows of its own label with the highest inner products. Its hard
negatives for a positive are the best rows of other labels whose score lies within a window
below the positive's score: near enough to teach something, too far to be mislabelled copies.

Vectors are cut into two halves, each with a codebook; a pair of codewords is a cell. What a
vector of a cell can score is bounded by the halves' products with the codewords plus the
cells' radii. For each anchor a heap visits the cells in the order of the summed bounds (the
multi-sequence algorithm) and stops as soon as no cell left can change a result, which
certifies it as exact.

The search is dealt out as blocks of anchors against blocks of rows. Rows are dealt to blocks
by a hash of their id, so every block has rows of all cells and labels, however common one of
them is, and only its best rows leave a task.

Rows with a NULL id, label or vector, or with a NULL, NaN or infinite component, take no part.
Of rows that share an id the lowest (label, vector) counts. Missing components of shorter vectors
count as 0. Ties go to the lower id. Components must be whole numbers; scores are exact below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.exact_search import usable
from corvid.llm.tables import stored
from corvid.session import work_path

CODEWORDS = 16  # for each half
TRAINING_ROWS = 4096  # bounded sample that the codebooks are fitted to
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 4096
SLACK = 1e-9  # relative, for rounding in bounds

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def fit_codebook(rows: np.ndarray, size: int = CODEWORDS, rounds: int = 10) -> np.ndarray:
    """Centres of ``rows`` by k-means from evenly spaced distinct rows."""
    distinct = np.unique(rows, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(size, len(distinct))).astype(int)]
    for _ in range(rounds):
        near = _nearest(rows, centres)
        centres = np.array([rows[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class CellIndex:
    """Rows in the cells of two half-space codebooks, each codeword with the radius of its rows."""

    def __init__(self, rows: np.ndarray, codebooks: list[np.ndarray]):
        self.codebooks, self.cut = codebooks, codebooks[0].shape[1]
        halves = rows[:, :self.cut], rows[:, self.cut:]
        words = [_nearest(half, book) for half, book in zip(halves, codebooks)]
        self.radii = []
        for half, book, word in zip(halves, codebooks, words):
            radius = np.full(len(book), -np.inf)  # a codeword without rows bounds nothing
            np.maximum.at(radius, word, np.sqrt(((half - book[word]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = words[0] * len(codebooks[1]) + words[1]
        self.order = np.argsort(cell, kind="stable")
        self.ends = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.longest = np.sqrt((rows ** 2).sum(1).max(initial=0))

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows, cell by cell from the highest bound down (in batches of ever more cells), each
        batch with the highest score that a row after it can have."""
        bounds, ranked = [], []
        for half, book, radius in zip((query[:self.cut], query[self.cut:]), self.codebooks, self.radii):
            length = np.sqrt(half @ half)
            bound = np.where(radius >= 0, book @ half + length * np.maximum(radius, 0), -np.inf)
            ranked.append(np.argsort(-bound))
            bounds.append(bound[ranked[-1]].tolist())
        (left, right), slack = bounds, SLACK * (1 + np.sqrt(query @ query) * self.longest)
        heap, batch, size = [(-left[0] - right[0], 0, 0)], [], 1
        while heap and heap[0][0] < np.inf:
            _, i, j = heappop(heap)
            if j + 1 < len(right):
                heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = ranked[0][i] * len(right) + ranked[1][j]
            if self.ends[cell] < self.ends[cell + 1]:
                batch.append(self.order[self.ends[cell]:self.ends[cell + 1]])
            if len(batch) == size:
                yield np.concatenate(batch), slack - heap[0][0] if heap else -np.inf
                batch, size = [], 2 * size
        if batch:
            yield np.concatenate(batch), -np.inf


class Block:
    """A block of rows with the searches that an anchor makes in it."""

    def __init__(self, rows: pa.Table, codebooks: list[np.ndarray]):
        self.vectors = _matrix(rows["vector"], sum(book.shape[1] for book in codebooks))
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.index = CellIndex(self.vectors, codebooks)

    def best_in_windows(self, query: np.ndarray, windows: list[tuple[float, float]], chosen: np.ndarray,
                        count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ids and scores of the ``count`` best ``chosen`` rows in it."""
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        for rows, bound in self.index.visit(query):
            rows = rows[chosen[rows]]
            scores = self.vectors[rows] @ query
            for i, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                ids, found = np.append(best[i][0], self.ids[rows[inside]]), np.append(best[i][1], scores[inside])
                order = np.lexsort((ids, -found))[:count]
                best[i] = ids[order], found[order]
            if all(bound < (found[-1] if len(found) == count else low) for (_, found), (low, _) in zip(best, windows)):
                break
        return best


def _search(anchors: DataFrame, rows: DataFrame, codebooks: list[np.ndarray], count: int,
            window: tuple[int, int] | None, n_anchors: int, n_rows: int) -> DataFrame:
    """The ``count`` best rows in each block for each anchor: of its label without ``window``; else of
    other labels, within the window of each of its ``positives``."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            block = Block(right, codebooks)
            queries = _matrix(left["vector"], block.vectors.shape[1])
            for query, anchor, label, positives in zip(queries, *(left[c].to_pylist() for c in ("id", "label", "positives"))):
                if window is None:
                    windows, chosen = [(-np.inf, np.inf)], (block.labels == label) & (block.ids != anchor)
                else:  # whole scores with low * positive <= 100 * score <= high * positive
                    windows = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in positives]
                    chosen = block.labels != label
                for positive, (ids, scores) in zip(positives or [{"id": None, "score": None}],
                                                   block.best_in_windows(query, windows, chosen, count)):
                    found += [(anchor, positive["id"], positive["score"], i, int(s)) for i, s in zip(ids.tolist(), scores)]
        columns = zip(*found) if found else [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in FOUND.split(", ")])

    spread = lambda df, size, name: df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(size)).cast("int"))
    every = lambda df, size, name: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(size - 1))))
    rows_blocks, anchor_blocks = -(-n_rows // BLOCK_ROWS), -(-n_anchors // BLOCK_ANCHORS)
    left = every(spread(anchors, anchor_blocks, "anchor_block"), rows_blocks, "row_block")
    right = every(spread(rows, rows_blocks, "row_block"), anchor_blocks, "anchor_block")
    keys = ["anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: for each row of
    ``vectors`` (id, label, vector: array of whole numbers as double) that ``is_anchor`` marks and each
    of its best ``positives`` other rows of the same label, the best ``negatives`` rows of other labels
    that score from ``window[0]`` to ``window[1]`` percent of the positive's score."""
    spark = vectors.sparkSession
    base = work_path(spark, "hard-negatives")
    known = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    rows = stored(known.select("id", "label", "vector", is_anchor.alias("asks")).groupBy("id")
                  .agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*"), f"{base}/rows")
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    if not size.anchors:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("vector").toArrow()
    sample = _matrix(drawn["vector"], max(size.width, 2))
    cut = sample.shape[1] // 2
    codebooks = [fit_codebook(sample[:, :cut]), fit_codebook(sample[:, cut:])]

    no_positives = F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    anchors = rows.where("asks").select("id", "label", "vector", no_positives)
    rows = spark.read.parquet(f"{base}/rows").select("id", "label", "vector")  # columns of its own, apart from the anchors'
    top = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    alike = _search(anchors, rows, codebooks, positives, None, size.anchors, size.n)
    alike = (alike.withColumn("rank", top("anchor_id")).where(F.col("rank") <= positives)
             .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    anchors = stored(anchors.drop("positives").join(alike, "id"), f"{base}/anchors")
    others = _search(anchors, rows, codebooks, negatives, window, size.anchors, size.n)
    return (others.withColumn("rank", top("anchor_id", "positive_id")).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
