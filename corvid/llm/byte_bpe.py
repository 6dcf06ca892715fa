"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is cut by the split pattern, and each piece is encoded on its own in two tiers. A
minimal perfect hash tells whether the whole piece is a vocabulary entry; most pieces end
there. The others are merged from single bytes: the bytes form a linked list, and a heap
always yields the adjacent pair of lowest rank (the leftmost of equals). A bounded memo in
front of both tiers answers the pieces that recur.

NULL texts count as empty and give an empty list of ids; texts are encoded whole, however
long, without special tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from corvid.llm.pieces import Memo, sequences

#: The split pattern published with the vocabulary. White space is spelt out as the
#: Unicode property, because the pattern's other engines read \s that way.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

SPREAD, ALL = 0x9E3779B97F4A7C15, (1 << 64) - 1
DECODED_AT_ONCE = 1 << 20  # token ids
REMEMBERED = 200_000  # pieces; they stay in memory beside whatever the worker does next
PLANE = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: ``n`` keys map to slots 0..n-1.

    Keys fall into small buckets; each bucket gets the first displacement that sends all
    its keys to free slots (largest buckets first), and buckets of one key name the last
    free slots directly. ``find`` compares the key stored in the slot, so unknown strings
    are told apart.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.n, self.buckets = n, max(n // 4, 1)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        free = np.ones(n, bool)
        shift = np.zeros(self.buckets, np.int64)
        slot_of = np.zeros(n, np.int64)
        tries = np.arange(512, dtype=np.uint64)
        singles = []
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                singles.append(group[0])
                continue
            first = 0
            while True:
                slots = self._slots(hashes[group][:, None], tries[None] + np.uint64(first))
                fits = free[slots].all(0)
                if len(group) > 1:
                    ordered = np.sort(slots, 0)
                    fits &= (ordered[1:] != ordered[:-1]).all(0)
                if fits.any():
                    break
                first += len(tries)
            pick = int(np.argmax(fits))
            shift[bucket[group[0]]] = first + pick
            slot_of[group] = slots[:, pick]
            free[slots[:, pick]] = False
        for key, slot in zip(singles, np.flatnonzero(free)):
            shift[bucket[key]] = -1 - slot
            slot_of[key] = slot
        self.shift = shift.tolist()
        self.keys, self.values = [b""] * n, [0] * n
        for i, slot in enumerate(slot_of.tolist()):
            self.keys[slot], self.values[slot] = keys[i], i

    def _slots(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (shift * np.uint64(SPREAD))) * np.uint64(SPREAD) >> np.uint64(32)
        return (mixed % np.uint64(self.n)).astype(np.int64)

    def find(self, key: bytes) -> int | None:
        """Position of ``key`` in the list given, or None."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        slot = -1 - shift if shift < 0 else (((h ^ (shift * SPREAD & ALL)) * SPREAD & ALL) >> 32) % self.n
        return self.values[slot] if self.keys[slot] == key else None


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary: token bytes, ids and the whole-piece hash."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.listed = list(ranks)
        self.ids = list(ranks.values())
        self.whole = PerfectHash(self.listed)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a rank file: one base64 token and its rank in each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @cached_property
    def encode_words(self) -> Callable[[list[str]], list[bytes]]:
        """Ids of each word, as 32-bit integers. What it remembers is kept as long as the Python
        worker keeps the broadcast vocabulary."""
        split, memo = Splitter().findall, Memo(
            lambda piece: array("i", self.encode_piece(piece.encode())).tobytes(), REMEMBERED)
        return lambda words: [b"".join(map(memo.__getitem__, split(word))) for word in words]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        at = self.whole.find(piece)
        return (self.ids[at],) if at is not None else self.merge(piece)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge single bytes by lowest rank. A part is known by its start: ``after`` has
        its end, ``before`` the start to its left, ``pair`` the rank of the part joined
        with the next one. Heap entries hold rank and start in one number; those whose
        rank is no longer that of the pair are stale."""
        rank_of, n = self.ranks.get, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n + 1))
        pair = [rank_of(piece[i:i + 2], -1) for i in range(n - 1)]
        pair.append(-1)
        heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), n)
            if pair[start] != rank:
                continue
            middle = after[start]
            end = after[start] = after[middle]
            before[end], pair[middle] = start, -1
            if end < n:
                pair[start] = rank = rank_of(piece[start:after[end]], -1)
                if rank >= 0:
                    heappush(heap, rank * n + start)
            else:
                pair[start] = -1
            left = before[start]
            if left >= 0:
                pair[left] = rank = rank_of(piece[left:end], -1)
                if rank >= 0:
                    heappush(heap, rank * n + left)
        out, at = [], 0
        while at < n:
            end = after[at]
            out.append(self.ranks[piece[at:end]])
            at = end
        return tuple(out)

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """The bytes of ``ids``, in parts. Unknown ids are an error."""
        for at in range(0, len(ids), DECODED_AT_ONCE):
            yield b"".join(map(self.tokens.__getitem__, ids[at:at + DECODED_AT_ONCE].tolist()))


class Splitter:
    """Finds the pieces of a text. Unicode properties make the pattern slow, so texts
    without characters beyond U+FFFF use the same pattern with its properties written out
    as character sets, which the standard engine looks up in a table."""

    def __init__(self, pattern: str = SPLIT):
        self.full = regex.compile(pattern)
        sets = {name: "".join(f"\\u{ord(m[0][0]):04x}-\\u{ord(m[0][-1]):04x}" for m in found)
                for name in ("L", "N", "White_Space")
                for found in [list(regex.finditer(rf"\p{{{name}}}+", PLANE))]}
        for name, chars in sets.items():
            pattern = pattern.replace(rf"\P{{{name}}}", f"[^{chars}]")
            pattern = regex.sub(r"(\[\^[^]]*)\\p\{%s\}" % name, lambda m: m[1] + chars, pattern)
            pattern = pattern.replace(rf"\p{{{name}}}", f"[{chars}]")
        self.plane = re.compile(pattern)

    def findall(self, text: str) -> list[str]:
        in_plane = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.plane if in_plane else self.full).findall(text)


def encoder(spark: SparkSession, vocabulary: Vocabulary):
    """A column function text -> array of token ids."""
    shared = spark.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids, starts in sequences(texts, shared.value.encode_words):
                yield pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))

    return encode


def decoder(spark: SparkSession, vocabulary: Vocabulary):
    """A column function array of token ids -> bytes. Unknown or NULL ids are an error,
    since bytes would be missing; a NULL array gives NULL."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([b"".join(shared.value.decode(ids.values.to_numpy())) if ids.is_valid else None for ids in lists],
                           pa.binary())

    return decode


CHECKED = StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()),
                      StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def checked_encoder(spark: SparkSession, vocabulary: Vocabulary, with_ids: bool = True):
    """A column function text -> ids, their number and digest, and the digest of the bytes that
    they decode to. One pass does it all, and without ``with_ids`` the ids stay in the task."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(CHECKED if with_ids else StructType(CHECKED.fields[1:]))
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids, starts in sequences(texts, shared.value.encode_words):
                each = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
                columns = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))] if with_ids else []
                columns += [pa.array(np.diff(starts)), pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in each]),
                            pa.array([_digest(shared.value.decode(x)) for x in each])]
                yield pa.StructArray.from_arrays(columns, CHECKED.names[-len(columns):])

    return check


def _digest(parts: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                     to: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of every whole text in column ``to`` (replaced if it exists)."""
    return docs.withColumn(to, encoder(docs.sparkSession, vocabulary)(F.col(text)))


def decode_documents(docs: DataFrame, vocabulary: Vocabulary, ids: str | Column = "token_ids",
                     to: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of every list of ids in column ``to`` (replaced if it exists)."""
    return docs.withColumn(to, decoder(docs.sparkSession, vocabulary)(ids))


def check_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "tokens",
                    with_ids: bool = True) -> DataFrame:
    """``docs`` with a struct ``to`` (replaced if it exists): ``token_ids`` (if asked for),
    ``n_tokens``, ``ids_sha256`` (over little-endian unsigned 32-bit integers) and
    ``decoded_sha256``, which equals the digest of the text if the ids give it back."""
    return docs.withColumn(to, checked_encoder(docs.sparkSession, vocabulary, with_ids)(F.col(text)))
