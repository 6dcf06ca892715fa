"""Phrase collocations of a corpus from a weighted de Bruijn graph of its words.

A node is a pair of neighbouring words, an edge a triple: it leads from its first two words to its
last two, weighted by how often the triple occurs. Shorter phrases need no counting of their own.
A pair occurs as often as edges flow into its node, plus once for each piece of text that it opens;
a word occurs as often as nodes end in it, plus once for each piece that it opens.

Each task builds the graphs of its texts and emits hashes with weights; weights are additive, so
Spark only sums them up by hash. Most phrases are rare, so a table of all phrases of a task would
be large and save few rows: a task adds up some graphs at a time and sends the sums on. Phrases
that are frequent in all are then looked up in one text each: tasks get a bitmap of fixed size that
tells which documents may name which phrases, and an exact join drops what passed it by chance.

Among frequent edges, nodes with one edge in and one edge out don't branch. The edges they link are
compacted into one passage, which tells boilerplate (long passages) from terms (short ones).

Words are told apart by 64-bit hashes salted with the language. NULL and empty texts have no words; a
NULL language counts as ``und``. Rows with a NULL or repeated doc_id count like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.tables import stored
from corvid.llm.words import BASE, mix, parts, text_buffer
from corvid.session import work_path

LEAST = 10
COVERED_PERCENT = 50
REPORTED = 2000
PART_BYTES = 1 << 20
ROWS_AT_ONCE = 1 << 16  # sent from a task's Python side to Spark
ROWS_HELD = 1 << 20  # of edges, nodes and words each, which a task adds up before it sends them

GROUPS = 256  # of documents, one of which names a phrase
SLOT_BITS = 27  # of the bitmap: 16 MB

#: What ends a word, and what ends a piece of text too.
BLANKS, ENDS = b" \t", b".,;:!?\n\v\f\r"
IS_END, IS_WORD = np.zeros(256, bool), np.ones(256, bool)
IS_END[list(ENDS)] = True
IS_WORD[list(BLANKS + ENDS)] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

NAMES = "gram bigint, words int, lang string, phrase string, first bigint, last bigint, left bigint, right bigint, n bigint"


class Graph(NamedTuple):
    """Words of some texts in order, and the node and edge that end at each."""
    names: list[str]  # distinct words
    name: np.ndarray  # place of each word in ``names``
    doc: np.ndarray
    depth: np.ndarray  # words of the same piece up to this one, 3 at most
    word: np.ndarray  # hashes
    node: np.ndarray
    edge: np.ndarray


def _hashes(values: list[str | None]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values), np.uint64, len(values))


def build(texts: pa.Array, langs: list[str]) -> Graph:
    buffer, starts = text_buffer(texts)
    is_word = IS_WORD[buffer]
    edges = np.flatnonzero(np.diff(is_word, prepend=False))  # texts end in a separator, so edges pair up
    bounds, lowered = np.concatenate([[0], edges, [len(buffer)]]).astype(np.int32), LOWER[buffer]
    runs = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(lowered)).dictionary_encode()
    name, first = runs.indices.to_numpy()[1::2], edges[::2]  # every other run is a word
    names = runs.dictionary.to_pylist()
    piece, doc = np.cumsum(IS_END[buffer], dtype=np.int32)[first], np.searchsorted(starts, first, "right") - 1
    depth = np.ones(len(first), np.int8)
    depth[1:] += piece[1:] == piece[:-1]
    depth[2:] += piece[2:] == piece[:-2]
    word = mix(_hashes(names)[name] + _hashes(langs)[doc])
    node, edge = np.zeros_like(word), np.zeros_like(word)
    node[1:] = mix(word[:-1] * np.uint64(BASE) + word[1:])
    edge[2:] = mix(node[1:-1] * np.uint64(BASE) + node[2:])
    return Graph(names, name, doc, depth, word, node, edge)


def _summed(keys: np.ndarray, weights: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``keys`` with the sum of their weights and one of their places."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights, places[order[first]]


def weigh(graph: Graph) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct edges, nodes and words with their weights: edges are counted, the weight of the
    others is what flows into them and the pieces that they open."""
    place = np.flatnonzero(graph.depth == 3)
    found = [_summed(graph.edge[place], np.ones(len(place), np.int64), place)]
    for depth, kind in ((2, graph.node), (1, graph.word)):
        _, inflow, ends = found[-1]
        opening = np.flatnonzero(graph.depth == depth)
        place = np.concatenate([ends, opening])
        found.append(_summed(kind[place], np.concatenate([inflow, np.ones(len(opening), np.int64)]), place))
    return found


def _graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], Graph]]:
    for batch in batches:
        for part in parts(batch, PART_BYTES):
            langs = part["lang"].to_pylist()
            yield part, langs, build(part["text"], langs)


def _weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges, nodes, words = [], [], []

    def sums(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, n, group = _summed(*(np.concatenate(column) for column in zip(*held)))
        held.clear()
        for at in range(0, len(keys), ROWS_AT_ONCE):
            rows = slice(at, at + ROWS_AT_ONCE)
            yield pa.RecordBatch.from_arrays([pa.array(keys[rows].view(np.int64)), pa.array(group[rows]), pa.array(n[rows])],
                                             ["gram", "doc_group", "n"])

    for part, _, graph in _graphs(batches):
        group = part["doc_group"].to_numpy()
        for held, (keys, n, place) in zip((edges, nodes, words), weigh(graph)):
            held.append((keys, n, group[graph.doc[place]]))
            if sum(len(keys) for keys, _, _ in held) >= ROWS_HELD:
                yield from sums(held)
    for held in (edges, nodes, words):
        if held:
            yield from sums(held)


def _namer(bitmap):
    """Rows of NAMES for the pairs and triples that ``bitmap`` lets their documents name, and one
    with the number of words of each language."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, langs, graph in _graphs(batches):
            group = part["doc_group"].to_numpy().astype(np.int64)[graph.doc]
            rows = []
            for size, kind in ((2, graph.node), (3, graph.edge)):
                slot = (kind >> np.uint64(64 - SLOT_BITS)).astype(np.int64) ^ group << SLOT_BITS - 8
                marked = bitmap.value[slot >> 6] >> (slot & 63).astype(np.uint64) & np.uint64(1)
                place = np.flatnonzero((marked == 1) & (graph.depth >= size))
                place = place[np.unique(kind[place], return_index=True)[1]]
                hashes = (kind[place], graph.word[place - size + 1], graph.word[place], graph.node[place - size + 2], graph.node[place])
                gram, first, last, left, right = (h.view(np.int64).tolist() for h in hashes)
                spelt = [" ".join(graph.names[j] for j in graph.name[i - size + 1:i + 1]) for i in place.tolist()]
                rows += zip(gram, [size] * len(gram), (langs[d] for d in graph.doc[place]), spelt, first, last, left, right,
                            [None] * len(gram))
            counts = np.bincount(graph.doc, minlength=len(langs)).tolist()
            total = {lang: 0 for lang in langs}
            for lang, n in zip(langs, counts):
                total[lang] += n
            rows += [(None, 0, lang, None, None, None, None, None, n) for lang, n in total.items()]
            kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for k in kinds], [f.split()[0] for f in NAMES.split(", ")])

    return name


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Bits for pairs of gram and document group. At most a row for each 64 slots is collected."""
    slot = F.shiftrightunsigned("gram", 64 - SLOT_BITS).bitwiseXOR(F.shiftleft(F.col("doc_group").cast("long"), SLOT_BITS - 8))
    bits = frequent.select(slot.alias("slot")).selectExpr("shiftright(slot, 6) as at", "shiftleft(1L, cast(slot & 63 as int)) as bit")
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << SLOT_BITS - 6, np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def passage_lengths(edges: DataFrame, path: str) -> DataFrame:
    """``gram, passage_words`` for each of ``edges`` (gram, left, right): the number of words of the passage
    that it forms with the edges linked to it by nodes without branches.

    Each edge points back to the one before it, and after each round to where that one pointed, so the
    rounds grow with the logarithm of the longest passage. Edges that still move when a round has
    settled none go round in a circle; they stay passages of their own.
    """
    into = edges.groupBy(F.col("right").alias("node")).agg(F.count("*").alias("n_in"), F.first("gram").alias("back"))
    out = edges.groupBy(F.col("left").alias("node")).agg(F.count("*").alias("n_out"), F.first("gram").alias("gram"))
    links = stored(into.join(out, "node").where("n_in = 1 and n_out = 1").select("gram", "back"), f"{path}/0")
    moving, before, rounds = -1, None, 0
    while moving and moving != before:
        before, rounds = moving, rounds + 1
        onward = links.select(F.col("gram").alias("back"), F.col("back").alias("further"))
        links = stored(links.select("gram", "back").join(onward, "back", "left").select(
            "gram", F.coalesce("further", "back").alias("back"), F.isnotnull("further").alias("moves")), f"{path}/{rounds}")
        moving = links.where("moves").count()
    settled = links.where("not moves").select("gram", F.col("back").alias("opening"))
    sizes = settled.groupBy("opening").agg((F.count("*") + 3).alias("passage_words"))
    known = edges.select("gram").join(settled, "gram", "left").select("gram", F.coalesce("opening", "gram").alias("opening"))
    return known.join(sizes, "opening", "left").select("gram", F.coalesce("passage_words", F.lit(3)).alias("passage_words"))


def find_collocations(docs: DataFrame, least: int = LEAST, covered_percent: int = COVERED_PERCENT,
                      reported: int = REPORTED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score, passage_words``: the ``reported`` phrases of 2 or 3 words of each
    language in ``docs`` (doc_id, text, lang) whose words belong together most.

    ``a`` is how often the phrase occurs (``least`` times or more), ``l`` and ``r`` how often its parts do
    where it falls apart most easily, ``n`` the number of words of the language, and ``score`` is
    a * a / (l * r) in millionths, rounded down. Phrases are left out if ``covered_percent`` of their
    occurrences or more lie in one frequent phrase that is longer. ``passage_words`` is the length of the
    longest unbranched passage that a phrase is part of; NULL if no frequent triple holds it.
    """
    spark = docs.sparkSession
    base = work_path(spark, "collocations")
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).cast("int").alias("doc_group"))
    # The group stands beside the hash and the weight, mostly 1, behind it: that packs best for the shuffle.
    # Weights are dealt out by hash first, so that no aggregate fills up and spills before the shuffle. Both
    # of its steps then run in the same task, which would hold the sums twice; hence twice as many tasks.
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    weights = texts.mapInArrow(_weights, "gram bigint, doc_group int, n bigint").repartition(tasks, "gram")
    frequent = stored(weights.groupBy("gram").agg(
        F.min("doc_group").alias("doc_group"), F.sum("n").alias("a")).where(F.col("a") >= least), f"{base}/frequent")
    bitmap = spark.sparkContext.broadcast(_bitmap(frequent))  # of fixed size
    named = stored(texts.mapInArrow(_namer(bitmap), NAMES), f"{base}/named")
    weight = frequent.select("gram", "a")
    phrases = stored(named.where("words > 0").drop("n").dropDuplicates(["gram"]).join(weight, "gram"), f"{base}/phrases")

    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), F.col(left).alias("left"), F.col(right).alias("right"))
    cuts = F.when(F.col("words") == 2, F.array(cut(1, "first", "last"))).otherwise(
        F.array(cut(1, "first", "right"), cut(2, "left", "last")))
    parts_of = (phrases.select("gram", "a", F.explode(cuts).alias("cut")).select("gram", "a", "cut.*")
                .join(weight.select(F.col("gram").alias("left"), F.col("a").alias("l")), "left")
                .join(weight.select(F.col("gram").alias("right"), F.col("a").alias("r")), "right"))
    whole = lambda c: F.col(c).cast("decimal(20,0)")  # products exceed 64 bits
    products = parts_of.select("gram", "k", "l", "r", (whole("a") * whole("a")).alias("aa"), (whole("l") * whole("r")).alias("lr"))
    score = F.expr("cast(aa * cast(1000000 as decimal(7,0)) as decimal(38,0)) div lr")
    scored = products.groupBy("gram").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    triples = phrases.where("words = 3")
    longer = (triples.select(F.explode(F.array("left", "right")).alias("gram"), F.col("a").alias("longer"))
              .groupBy("gram").agg(F.max("longer").alias("longer")))
    kept = (phrases.select("gram", "lang", "phrase", "a").join(longer, "gram", "left")
            .where(F.isnull("longer") | (100 * F.col("longer") < covered_percent * F.col("a"))).join(scored, "gram"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = stored(kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported), f"{base}/top")

    lengths = triples.select("gram", "left", "right").join(passage_lengths(triples.select("gram", "left", "right"), f"{base}/passages"), "gram")
    around = (lengths.select(F.explode(F.array("gram", "left", "right")).alias("gram"), "passage_words")
              .groupBy("gram").agg(F.max("passage_words").alias("passage_words")))
    totals = named.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(totals, "lang").join(around, "gram", "left").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "passage_words")
