"""Vectorised words, word hashes and shingles of many texts at once (numpy).

A batch of texts is laid out as one byte buffer, so that splitting and hashing cost a few
array passes instead of a Python step per word. Word bytes are told from separators by a
256-entry table; every byte of a non-ASCII character has the same class, so UTF-8 texts
split exactly as their code points would.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

#: Words are runs of anything but ASCII white space.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])


def byte_map(separators: bytes, lower: bool = False) -> np.ndarray:
    """256 entries: 0 for a separator, else the byte (A-Z lowered if asked for) plus one."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


PLAIN_WORDS = byte_map(BLANKS)
LOWER_WORDS = byte_map(BLANKS, lower=True)


def parts(batch, size: int = 1 << 21):
    """Slices of an array of texts (or of a batch with a column ``text``) of about ``size``
    bytes, at least one text each, so that a task's arrays stay small."""
    texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(total):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one line end after each, and the start of each text
    (one entry more than texts). NULL counts as empty."""
    column = texts.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    size = np.diff(ends)
    if column.null_count:
        size = np.where(column.is_valid().to_numpy(zero_copy_only=False), size, 0)
    raw = column.buffers()[2]
    raw = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    starts = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size + 1, out=starts[1:])
    out = np.full(starts[-1], 0x0A, np.uint8)
    for i, n in enumerate(size):
        out[starts[i]:starts[i] + n] = raw[ends[i]:ends[i] + n]
    return out, starts


def mix(h: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def count_bytes(buffer: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of ``table`` over the bytes of each text (its closing separator included)."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(table[buffer], dtype=np.int64)])
    return np.diff(total[starts])


def hash_words(buffer: np.ndarray, starts: np.ndarray, table: np.ndarray,
               holding: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words before each text.

    With ``holding`` (a table of 0 and 1), runs without any byte marked there are left out.
    """
    hashes, counts, block = [], [np.zeros(1, np.int64)], 1 << 20
    at = 0
    while at < len(starts) - 1:  # whole texts, about 1 MB at a time, so that arrays stay small
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + block, "right")) - 1)
        data = table[buffer[starts[at]:starts[to]]]
        word = np.empty(len(data) + 1, bool)
        word[0], word[1:] = False, data != 0
        edge = np.flatnonzero(word[1:] != word[:-1])  # texts end in a separator, so edges pair up
        first, last = edge[::2], edge[1::2]
        if holding is not None:
            marked = np.concatenate([np.zeros(1, np.int64), np.cumsum(holding[buffer[starts[at]:starts[to]]], dtype=np.int64)])
            kept = marked[last] > marked[first]
            first, last = first[kept], last[kept]
        power, inverse = _powers(len(data) + 1)
        total = np.cumsum(data * power[:len(data)], dtype=np.uint64)
        before = np.where(first > 0, total[first - 1], np.uint64(0))
        hashes.append(mix((total[last - 1] - before) * inverse[first] + (last - first).astype(np.uint64)))
        counts.append(np.searchsorted(first, starts[at + 1:to + 1] - starts[at]) + counts[-1][-1])
        at = to
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.concatenate(counts)


def shingle(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on (positions that have so many)."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(BASE) + words[i:i + n])
    return out
