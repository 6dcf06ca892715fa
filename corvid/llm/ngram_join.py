"""Exact Jaccard join of documents on word n-gram sets, by vertical partitioning.

All n-grams have one global order: frequent ones last, the others by hash. It is cut twice.

* The first part of each document's set is its prefix. Two sets that are similar enough
  share a tenth of their n-grams within their prefixes, so documents meet only on those,
  frequent n-grams hardly ever stand there, and a document that shares less drops out.
* For pairs that met, the whole order is cut into FRAGMENTS ranges. Each range counts its
  part of the overlap on its own, and the parts are summed for each pair.

Documents with equal sets are one class and take part once. Links are wanted for grouping,
not as a list of all pairs, so the classes that meet on an n-gram are first compared with
one hub, the one with most frequent n-grams (in a family of near copies, the text they come
from). Only classes that the hub doesn't connect are compared with the others, and a
parity sketch, whose differing bits never exceed the sets' difference, drops the
hopeless pairs within the join. No link between different components is lost.

Words are runs of anything but ASCII white space, with A-Z lowered. Texts with fewer words
than an n-gram have one entry, the whole sequence. Texts without words (or NULL) have an
empty set and link with nothing. Rows with a NULL doc_id get no component; rows that share a
doc_id are one document in the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.tables import sent_if_small, stored
from corvid.llm.words import LOWER_WORDS, hash_words, mix, parts, shingle, text_buffer
from corvid.operators.clustering import connected_components
from corvid.session import work_path

LENGTH = 5
PERCENT = 75
FRAGMENTS = 8
SKETCH = 32  # 64-bit words
FOLDED = 8  # of a sketch as it stands beside n-grams

#: An n-gram is frequent if more than one in so many documents has it. At most this number
#: times the mean set size can be frequent, which bounds what tasks are sent.
FREQUENT_ONE_IN = 2000
#: A set's prefix is as long as it must be for similar sets to share one in so many n-grams.
SHARED_ONE_IN = 10
CHUNK = 2_000_000  # n-grams counted at a time


def document_sets(texts: pa.Array, length: int = LENGTH) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    words, before = hash_words(*text_buffer(texts), LOWER_WORDS)
    grams = shingle(words, length) + np.uint64(length)
    whole = lambda a, b: shingle(words[a:b], b - a) + np.uint64(b - a)
    return [np.unique(grams[a:b - length + 1]) if b - a >= length else whole(a, b) if b > a else words[:0]
            for a, b in zip(before[:-1].tolist(), before[1:].tolist())]


def signature(grams: np.ndarray) -> int:
    return int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    odd = np.bincount((grams >> np.uint64(7)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _summaries(length: int):
    """Rows (doc_id, size, sig, s0..) for documents, and (gram, n) for n-grams that recur in a chunk."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_docs, held_grams = [], 0, 0

        def frequent() -> pa.RecordBatch:
            grams = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
            start = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
            n = np.diff(np.append(start, len(grams)))
            many = n >= max(4, held_docs / FREQUENT_ONE_IN)
            return _batch(gram=pa.array(grams[start[many]].view(np.int64)), n=pa.array(n[many]))

        for batch in chain.from_iterable(map(parts, batches)):
            sets = document_sets(batch["text"], length)
            sketches = np.stack([parity_sketch(s) for s in sets]) if sets else np.zeros((0, SKETCH), np.int64)
            yield _batch(doc_id=batch["doc_id"].cast(pa.int64()), size=pa.array([len(s) for s in sets], pa.int64()),
                         sig=pa.array([signature(s) for s in sets], pa.int64()),
                         **{f"s{i}": pa.array(sketches[:, i]) for i in range(SKETCH)})
            for one in sets:
                held.append(one)
                held_docs, held_grams = held_docs + 1, held_grams + len(one)
                if held_grams > CHUNK:
                    yield frequent()
                    held, held_docs, held_grams = [], 0, 0
        yield frequent()

    return summarise


SUMMARY = ["doc_id", "size", "sig", *(f"s{i}" for i in range(SKETCH)), "gram", "n"]


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(k, pa.nulls(rows, pa.int64())) for k in SUMMARY], SUMMARY)


def _prefixes(shared, length: int, percent: int):
    """Rows (gram, sig, weight) of each set's prefix; equal sets of a task are sent once."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, count = shared.value
        seen = set()
        for batch in chain.from_iterable(map(parts, batches)):
            grams, sigs, weights = [np.zeros(0, np.uint64)], [], []
            for one in document_sets(batch["text"], length):
                sig = signature(one)
                if not len(one) or sig in seen:
                    continue
                seen.add(sig)
                often = np.zeros(len(one), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, one), len(frequent) - 1)
                    often = np.where(frequent[at] == one, count[at], 0)
                size = len(one) - -(-percent * len(one) // 100) + max(len(one) // SHARED_ONE_IN, 1)
                grams.append(one[np.argsort(often, kind="stable")[:size]])
                sigs.append(np.full(size, sig))
                weights.append(np.full(size, 1000 * np.count_nonzero(often) // len(one)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate([*sigs, np.zeros(0, np.int64)])),
                 pa.array(np.concatenate([*weights, np.zeros(0, np.int64)]).astype(np.int16))], ["gram", "sig", "weight"])

    return prefixes


def _fragments(length: int):
    """Rows (id, fragment, grams, sketch): each set cut at fixed places of the global order."""

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(parts, batches)):
            sets = document_sets(batch["text"], length)
            cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(64 - FRAGMENTS.bit_length() + 1))
            ends = np.array([np.concatenate([np.searchsorted(s, cuts), [len(s)]]) for s in sets]).reshape(-1, FRAGMENTS)
            base = np.cumsum([0, *map(len, sets)])[:-1]
            offsets = np.append(0, (ends + base[:, None]).ravel())
            flat, bounds = np.concatenate([*sets, np.zeros(0, np.uint64)]), offsets.tolist()
            sketches = np.concatenate([np.zeros(0, np.int64), *(parity_sketch(flat[a:b]) for a, b in zip(bounds, bounds[1:]))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), FRAGMENTS).astype(np.int64)),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets))),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(offsets)) * SKETCH, pa.int32()), pa.array(sketches))],
                ["id", "fragment", "grams", "sketch"])

    return fragments


def _shared(rows: DataFrame, who: str) -> DataFrame:
    """Rows whose n-gram more than one ``who`` has."""
    place = Window.partitionBy("gram")
    return (rows.withColumns({"lowest": F.min(who).over(place), "highest": F.max(who).over(place)})
            .where("lowest < highest"))


def _hopeful(both: Column, percent: int, words: int = SKETCH) -> Column:
    """Whether sets with sketches s0.. and l_s0.. can be similar: at ``percent`` similarity they
    differ in at most (100 - percent) / (100 + percent) of their summed sizes."""
    differing = sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"l_s{i}"))) for i in range(words)), F.lit(0))
    return differing * (100 + percent) <= both * (100 - percent)


def _hopeful_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    for side, mark in (("a", "l_"), ("b", "")):
        named = sketches.select(F.col("id").alias(side), *(F.col(f"s{i}").alias(f"{mark}s{i}") for i in range(SKETCH)))
        pairs = pairs.join(sent_if_small(named, 8 * (SKETCH + 1)), side)
    return pairs.where(_hopeful(F.col("both"), percent)).select("a", "b", "both")


def _meet(pairs: DataFrame, sets: DataFrame, what: str) -> DataFrame:
    """``pairs`` by fragment, with the column ``what`` of both documents as ``left`` and ``right``."""
    pairs = sent_if_small(pairs, 24)  # then only what belongs to pairs is moved
    left = sets.select(F.col("id").alias("a"), "fragment", F.col(what).alias("left")).join(pairs, "a")
    right = sets.select(F.col("id").alias("b"), "fragment", F.col(what).alias("right")).join(pairs.drop("both"), "b")
    return left.join(right, ["a", "b", "fragment"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int, path: str) -> DataFrame:
    """Those of ``pairs`` (a, b, both: sum of the sizes) that are similar enough."""
    by_part = F.sum("part").alias("total")
    # Sketches of the parts first: they are much smaller than long documents' sets.
    apart = _meet(pairs, sets, "sketch").select("a", "b", "both", "fragment", F.aggregate(
        F.zip_with("left", "right", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x).alias("part"))
    apart = apart.groupBy("a", "b", "both", "fragment").agg(F.min("part").alias("part")).groupBy("a", "b", "both").agg(by_part)
    close = stored(apart.where(F.col("total") * (100 + percent) <= F.col("both") * (100 - percent)).drop("total"), path)
    overlap = _meet(close, sets, "grams").select(
        "a", "b", "both", "fragment", F.size(F.array_intersect("left", "right")).alias("part"))
    overlap = (overlap.groupBy("a", "b", "both", "fragment").agg(F.max("part").alias("part"))  # rows may repeat an id
               .groupBy("a", "b", "both").agg(F.sum("part").alias("overlap")))
    return overlap.where(100 * F.col("overlap") >= percent * (F.col("both") - F.col("overlap"))).select("a", "b")


def similar_components(docs: DataFrame, length: int = LENGTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text): the size of
    its set and the lowest doc_id that it reaches through links of at least ``percent`` percent
    Jaccard similarity."""
    spark: SparkSession = docs.sparkSession
    base = work_path(spark, "ngram-join")
    texts = docs.select("doc_id", "text")

    summary = stored(texts.mapInArrow(_summaries(length), ", ".join(f"{k} bigint" for k in SUMMARY)), f"{base}/summary")
    sizes = summary.where("size is not null").drop("gram", "n")
    total = sizes.count()
    often = (summary.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") > max(total / FREQUENT_ONE_IN, 4)).toPandas())
    grams = often["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    shared = spark.sparkContext.broadcast((grams[order], often["n"].to_numpy(np.int64)[order]))

    met = texts.mapInArrow(_prefixes(shared, length, percent), "gram bigint, sig bigint, weight smallint")
    met = _shared(met, "sig").select("gram", "sig", "weight").distinct()
    classes = (sizes.where("size > 0 and doc_id is not null").groupBy("sig", "size")
               .agg(F.min("doc_id").alias("id"), *(F.first(f"s{i}").alias(f"s{i}") for i in range(SKETCH))))
    met = stored(met.join(classes.select("sig", "size", "id"), "sig").select("gram", "id", "size", "weight"), f"{base}/met")
    # A partner may be smaller, down to ``percent`` of the size, and then has to share less.
    least = F.floor(F.floor(F.col("size") * percent / 100) / SHARED_ONE_IN)
    enough = met.groupBy("id", "size").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("id")
    met = _shared(met.join(sent_if_small(enough, 8), "id", "left_semi"), "id")
    hub = F.max(F.struct("weight", "size", "id")).over(Window.partitionBy("gram"))
    met = stored(met.withColumn("hub", hub).select(
        "gram", "id", "size", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size")), f"{base}/close")

    taking_part = stored(met.select(F.col("id").alias("doc_id")).distinct(), f"{base}/taking-part")
    sets = stored(texts.join(sent_if_small(taking_part, 8), "doc_id", "left_semi")
                  .mapInArrow(_fragments(length), "id bigint, fragment int, grams array<bigint>, sketch array<bigint>"), f"{base}/sets")

    alike = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    pairs = (met.where((F.col("id") != F.col("hub")) & alike("size", "hub_size"))
             .select(F.col("id").alias("a"), F.col("hub").alias("b"), (F.col("size") + F.col("hub_size")).alias("both")).distinct())
    sketches = stored(classes.drop("sig", "size").join(sent_if_small(taking_part, 8), F.col("id") == F.col("doc_id"), "left_semi"),
                      f"{base}/sketches")
    pairs = stored(_hopeful_pairs(pairs, sketches, percent), f"{base}/hub-pairs")
    first = stored(_links(pairs, sets, percent, f"{base}/hub-close"), f"{base}/hub-links")
    nodes = taking_part.select(F.col("doc_id").alias("id"))
    groups = stored(connected_components(nodes, first, "a", "b"), f"{base}/groups")

    # What the hubs left apart: classes outside the hub's group, against all others they met.
    fold = (reduce(Column.bitwiseXOR, (F.col(f"s{j}") for j in range(i, SKETCH, FOLDED))).alias(f"s{i}") for i in range(FOLDED))
    known = stored(groups.join(sketches.select("id", *fold), "id"), f"{base}/known")
    main = groups.select(F.col("id").alias("hub"), F.col("component").alias("main"))
    grouped = met.select("gram", "id", "size", "hub").join(sent_if_small(known, 8 * (FOLDED + 2)), "id")
    left = grouped.join(sent_if_small(main, 16), "hub").where("component != main").drop("main", "hub")
    open_grams = met.select("gram", "id", "hub").join(sent_if_small(groups, 16), "id").join(
        sent_if_small(main, 16), "hub").where("component != main").select("gram").distinct()
    right = grouped.drop("hub").join(open_grams, "gram", "left_semi")
    left = left.select("gram", *(F.col(c).alias(f"l_{c}") for c in left.columns if c != "gram"))
    both = F.col("size") + F.col("l_size")
    apart = (F.col("component") != F.col("l_component")) & alike("size", "l_size")
    pairs = (right.join(left, (right["gram"] == left["gram"]) & apart & _hopeful(both, percent, FOLDED))
             .select(F.least("id", "l_id").alias("a"), F.greatest("id", "l_id").alias("b"), both.alias("both")).distinct())
    pairs = stored(_hopeful_pairs(pairs, sketches, percent), f"{base}/other-pairs")
    second = stored(_links(pairs, sets, percent, f"{base}/other-close"), f"{base}/other-links")

    joined = connected_components(nodes, first.unionByName(second), "a", "b")
    named = classes.select("sig", "size", "id").join(joined, "id", "left").select(
        "sig", "size", F.coalesce("component", "id").alias("component_id"))
    rows = sizes.select("doc_id", "size", "sig").join(named, ["sig", "size"], "left")
    return rows.select("doc_id", F.col("size").alias("n_shingles"),
                       F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
