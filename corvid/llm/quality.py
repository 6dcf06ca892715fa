"""Quality rules: document statistics, two fixed rules and a boosted-tree verdict.

Statistics are taken over whole texts. Words are runs of anything but ASCII white space;
words, windows and lines are compared by 64-bit hashes. A NULL or blank text has no words,
so the first rule rejects it. A NULL doc_id is kept as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from corvid.llm.boosting import Forest, fit
from corvid.llm.words import BASE, BLANKS, PLAIN_WORDS, byte_map, count_bytes, hash_words, mix, parts, shingle, text_buffer

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

#: At most so many labelled documents train the model.
TRAINING_ROWS = 8_000
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares the model reads, and how quality may move with each (-1: never up as it grows).
SHARES = {"symbol_share": -1, "repeat_share": -1, "dup_line_share": -1, "capital_share": -1, "shout_share": -1,
          "bar_share": -1, "digit_share": 0, "word_length": 0, "distinct_share": 0, "words_log": 0}

LINES = byte_map(b"\n")


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


NOT_BLANK = 1 - _flags(BLANKS)
FIRST_BYTES = NOT_BLANK * (1 - _flags(bytes(range(0x80, 0xC0))))  # one for each code point


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs, for each place."""
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[place]


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts and shares of each text in a batch."""
    found = [_statistics(part) for part in parts(texts)] or [_statistics(texts)]
    return {k: np.concatenate([f[k] for f in found]) for k in found[0]}


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    buffer, starts = text_buffer(texts)
    number = np.arange(len(texts))
    words, before = hash_words(buffer, starts, PLAIN_WORDS)
    n_words = np.diff(before)
    doc = np.repeat(number, n_words)
    salt = mix(doc.astype(np.uint64) + np.uint64(BASE))

    windows = shingle(words, 3)
    whole = doc[:len(windows)] == doc[2:]
    again = np.zeros(len(words), bool)
    place = np.flatnonzero(whole)
    place = place[_repeats(windows[place] ^ salt[place]) > 1]
    for i in range(3):
        again[place + i] = True

    lines, lines_before = hash_words(buffer, starts, LINES, NOT_BLANK)
    line_doc = np.repeat(number, np.diff(lines_before))
    _, first = np.unique(lines ^ mix(line_doc.astype(np.uint64) + np.uint64(BASE)), return_index=True)
    distinct = np.zeros(len(words), bool)
    distinct[np.unique(words ^ salt, return_index=True)[1]] = True

    chars = count_bytes(buffer, starts, FIRST_BYTES)
    out = {"n_words": n_words, "word_chars": chars,
           "n_symbols": count_bytes(buffer, starts, _flags(SYMBOLS)),
           "n_dup_lines": np.diff(lines_before) - np.bincount(line_doc[first], minlength=len(texts)),
           "n_repeat_words": np.bincount(doc[again], minlength=len(texts))}
    some_chars, some_words = np.maximum(chars, 1), np.maximum(n_words, 1)
    count = lambda members: count_bytes(buffer, starts, _flags(members)) / some_chars
    out |= {"symbol_share": out["n_symbols"] / some_chars, "repeat_share": out["n_repeat_words"] / some_words,
            "dup_line_share": out["n_dup_lines"] / np.maximum(np.diff(lines_before), 1),
            "capital_share": count(bytes(range(65, 91))), "shout_share": count(b"!"), "bar_share": count(b"|"),
            "digit_share": count(b"0123456789"), "word_length": chars / some_words,
            "distinct_share": np.bincount(doc[distinct], minlength=len(texts)) / some_words,
            "words_log": np.log1p(n_words)}
    return out


def _struct(columns: dict[str, np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns))


@F.arrow_udf(StructType([StructField(k, DoubleType()) for k in SHARES]))
def text_shares(texts: pa.Array) -> pa.Array:
    stats = statistics(texts)
    return _struct({k: stats[k].astype(float) for k in SHARES})


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Forest | None:
    """Fit on at most ``limit`` documents that ``labels`` (doc_id, quality) marks 0 or 1, drawn
    by a hash of their id. None if they don't show both classes."""
    drawn = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``limit`` rows of two numbers
            .select("quality", text_shares("text").alias("s")).select("quality", "s.*").toPandas())
    if rows["quality"].nunique() < 2:
        return None
    return fit(rows[list(SHARES)].to_numpy(float), rows["quality"].to_numpy(float), np.array(list(SHARES.values())))


def judge(model: Forest | None) -> Column:
    """A column function text -> struct of counts, ``base_failed``, ``score`` and ``kept``."""
    longs = [StructField(k, LongType()) for k in COUNTS]

    @F.arrow_udf(StructType([*longs, StructField("score", DoubleType())]))
    def scored(texts: pa.Array) -> pa.Array:
        stats = statistics(texts)
        shares = np.stack([stats[k] for k in SHARES], 1).astype(float)
        score = model.score(shares) if model else np.ones(len(texts))
        return _struct({k: stats[k].astype(np.int64) for k in COUNTS} | {"score": score})

    return scored


def apply_rules(docs: DataFrame, model: Forest | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with a struct ``quality_rules``: the five counts, ``base_failed`` (too few words,
    or too many in repeated windows), ``score`` (1: good) and ``kept``. Without a model the
    fixed rules alone decide."""
    q = F.col("quality_rules")
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEATED_PERCENT * q.n_words)
    return (docs.withColumn("quality_rules", judge(model)("text"))
            .withColumn("quality_rules", q.withField("base_failed", failed)
                        .withField("kept", ~failed & (q.score >= keep_from))))
