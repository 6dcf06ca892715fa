"""Token-id files: documents encoded with a word tokenizer, coded by Simple-8b, in id order.

A token file set is a Parquet folder written by Spark's committer, so lost executors leave no
half-written files, and any store that Spark knows can hold it. Files are ranges of doc_id
in ascending order; each row has a document's ids as one coded value (see ``simple8b``).

NULL texts count as empty: their document has the end id only. Rows with a NULL doc_id come
first; rows that share a doc_id are ordered by their coded ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from corvid.llm import simple8b
from corvid.llm.pieces import Memo, sequences

END_ID = 2
WORDS_AT_ONCE = 10_000
#: Words of ASCII and the letters up to U+00FF, which keep their length in lower case.
LATIN = re.compile("[\0-\x7f\xc0-\xff]*").fullmatch
CODED_AT_ONCE = 1 << 18  # ids, or bytes of coded ones


class WordEncoder:
    """Ids of words by the tokenizers library, as 32-bit integers. The tokenizer drops white space
    and never joins what it separates, so a text's ids are those of its words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        suffix, ids = json.loads(definition)["model"].get("end_of_word_suffix") or "", tokenizer.get_vocab()
        self.encode = tokenizer.encode_batch_fast
        self.length = np.zeros(max(ids.values()) + 1, np.int64)  # bytes that a token stands for
        for token, i in ids.items():
            self.length[i] = len(token.removesuffix(suffix)) or len(token)
        self.memo = Memo(lambda word: self.apart([word])[0])

    def __call__(self, words: list[str]) -> list[bytes]:
        return self.memo.of_all(words, self.encode_words)

    def encode_words(self, words: list[str]) -> list[bytes]:
        out = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            plain = [word.isascii() or LATIN(word) is not None for word in some]
            joined = iter(self.joined([word.strip(" \t\n\v\f\r") for word, x in zip(some, plain) if x]))
            apart = iter(self.apart([word for word, x in zip(some, plain) if not x]))
            out += [next(joined if x else apart) for x in plain]
        return out

    def apart(self, words: list[str]) -> list[bytes]:
        return [array("i", x.ids).tobytes() for x in self.encode(words, add_special_tokens=False)]

    def joined(self, words: list[str]) -> list[bytes]:
        """Ids of Latin words, encoded as one text, which takes half the time. The tokens spell the
        words, so their lengths tell where each word ends; if they don't, words are encoded apart."""
        ids = np.array(self.encode([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.cumsum([0, *(len(word) if word.isascii() else len(word.encode()) for word in words)])
        spelt = np.append(0, np.cumsum(self.length[ids]))
        if spelt[-1] != ends[-1] or (spelt[at := np.searchsorted(spelt, ends)] != ends).any():
            return self.apart(words)
        data, at = ids.tobytes(), (4 * at).tolist()
        return [data[a:b] for a, b in zip(at, at[1:])]


_encoders: dict[str, WordEncoder] = {}  # one for each tokenizer, kept while the Python worker lives


def word_encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def _groups(lists: list) -> Iterator[list]:
    """``lists`` in groups of about CODED_AT_ONCE entries, which bounds the arrays of the coder."""
    held, total = [], 0
    for one in lists:
        held.append(one)
        total += len(one)
        if total >= CODED_AT_ONCE:
            yield held
            held, total = [], 0
    if held:
        yield held


def coder(spark: SparkSession, definition: str):
    """A column function text -> coded ids with the end id."""
    shared = spark.sparkContext.broadcast(definition)  # as large as the tokenizer's file

    @F.arrow_udf(BinaryType())
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, end = word_encoder(shared.value), np.array([END_ID], np.int32)
        for texts in batches:
            for ids, starts in sequences(texts, encode):
                lists = [np.concatenate([ids[a:b], end]) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.array([one for group in _groups(lists) for one in simple8b.encode(group)], pa.binary())

    return code


@F.arrow_udf(ArrayType(LongType()))
def token_ids(coded: pa.Array) -> pa.Array:
    """The ids of each coded value."""
    return pa.array([x.astype(np.int64) for x in simple8b.decode(coded.to_pylist())], pa.list_(pa.int64()))


@F.arrow_udf(StructType([StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())]))
def token_digest(coded: pa.Array) -> pa.Array:
    """Number of ids and crc32 of them as little-endian unsigned 32-bit integers."""
    digests = [(len(x), zlib.crc32(x.astype("<u4"))) for group in _groups(coded.to_pylist()) for x in simple8b.decode(group)]
    return pa.array(digests, pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Write all ``docs`` (doc_id, text) to ``path``. Texts are dealt into id ranges before
    they are encoded, so each is encoded once and the sampling of ranges costs a plain scan."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id")
     .select("doc_id", coder(spark, definition)("text").alias("coded"), F.spark_partition_id().alias("part"))
     .sortWithinPartitions("doc_id", "coded").write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of a token file set, ``start`` being the number
    of ids in all documents before."""
    rows = (spark.read.parquet(path).withColumn("digest", token_digest("coded"))
            .select("part", "doc_id", "digest.*"))
    order = Window.partitionBy("part").orderBy(F.col("doc_id").asc_nulls_first(), "ids_crc32")
    rows = rows.withColumn("inside", F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each id range
    files = files.select("part", F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("outside"))
    return rows.join(F.broadcast(files), "part").select(
        "doc_id", (F.coalesce("outside", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("start"), "n_tokens", "ids_crc32")
