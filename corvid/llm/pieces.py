"""Texts as sequences of pieces, so that tokenizers work on each distinct piece once.

A piece starts with white space (but for a text's first one) and ends before the next white
space. No token and no match of the tokenizers' split patterns reaches across such a place, so
what a text gives is what its pieces give, one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corvid.llm.words import BLANKS, parts

PART_BYTES = 1 << 24  # of texts whose pieces are only counted
SEQUENCE_BYTES = 1 << 22  # of texts whose ids are laid out
SPREAD_PIECES = 1 << 17  # ids of about so many pieces are laid out at a time
#: What is remembered: so many pieces at most, none longer than so many characters.
MEMO_PIECES = 400_000
MEMO_LENGTH = 64


def _table(*members: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


BLANK = _table(*BLANKS)
#: Last byte, and the one before it, of the white space characters beyond ASCII.
WIDE_LAST = _table(0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F)
WIDE_BEFORE = _table(0xC2, 0x80, 0x81, 0x9A)


class Pieces(NamedTuple):
    distinct: list[str]
    which: np.ndarray  # for each piece of all texts in order, its place in ``distinct``
    before: np.ndarray  # number of pieces before each text, and of all


def cut(texts: pa.Array) -> Pieces:
    """The pieces of ``texts``; NULL and empty texts have none."""
    column = pa.array(texts, pa.string()).fill_null("").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(ends) or ends[0] == ends[-1]:
        return Pieces([], np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    blank = BLANK[data]
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[2:] &= ~(WIDE_LAST[data[1:-1]] & WIDE_BEFORE[data[:-2]])
    opens[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(opens)
    offsets = np.append(starts, len(data)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    return Pieces(found.dictionary.to_pylist(), found.indices.to_numpy(), np.searchsorted(starts, ends))


class Memo(dict):
    """Results by piece; ``work`` gives those of pieces not remembered. When it is full, only
    what was looked up since it was half full stays."""

    def __init__(self, work: Callable[[str], object], most: int = MEMO_PIECES):
        self.work, self.half, self.older = work, most // 2, {}

    def __missing__(self, piece: str):
        result = self.older.get(piece)
        if result is None:
            result = self.work(piece)
        if len(piece) <= MEMO_LENGTH:
            self._make_room(1)
            self[piece] = result
        return result

    def _make_room(self, pieces: int) -> None:
        if len(self) + pieces > self.half:
            self.older = dict(self)
            self.clear()

    def of_all(self, pieces: list[str], work: Callable[[list[str]], list]) -> list:
        """Results of distinct ``pieces``; ``work`` gives those of all that are not remembered at once."""
        results = [self.older.get(piece) if result is None else result for piece, result in zip(pieces, map(self.get, pieces))]
        fresh = iter(work([piece for piece, result in zip(pieces, results) if result is None]))
        results = [next(fresh) if result is None else result for result in results]
        short = [(piece, result) for piece, result in zip(pieces, results) if len(piece) <= MEMO_LENGTH][:self.half]
        self._make_room(len(short))
        self.update(short)
        return results


def totals(texts: pa.Array, numbers_of: Callable[[list[str]], np.ndarray]) -> Iterator[np.ndarray]:
    """The sum of the numbers of all pieces of each text, for some texts at a time."""
    for part in parts(texts, PART_BYTES):
        found = cut(part)
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(numbers_of(found.distinct)[found.which])])
        yield np.diff(total[found.before])


def sequences(texts: pa.Array, ids_of: Callable[[list[str]], list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The joined ids of all pieces, and where those of each text start (one entry more than
    texts), for some texts at a time. ``ids_of`` gives those of each piece as little-endian 32-bit integers."""
    for part in parts(texts, SEQUENCE_BYTES):
        found = cut(part)
        ids = ids_of(found.distinct)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, at = np.frombuffer(b"".join(ids), "<i4"), 0
        while at < len(part):
            to = max(at + 1, int(np.searchsorted(found.before, found.before[at] + SPREAD_PIECES, "right")) - 1)
            joined, ends = spread(flat, size, found.which[found.before[at]:found.before[to]])
            yield joined, ends[found.before[at:to + 1] - found.before[at]]
            at = to


def spread(flat: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``flat`` holds groups of the sizes ``size``. The groups named by ``which``, joined, and
    where each starts (one entry more than groups)."""
    first = np.cumsum(size) - size
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(size[which])])
    return flat[np.repeat(first[which] - ends[:-1], size[which]) + np.arange(ends[-1])], ends
