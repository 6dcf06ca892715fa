"""Simple-8b coding of non-negative integers into 64-bit words (numpy).

A word holds a 4-bit selector and 60 bits of payload: as many equal slots as the selector
names. Numbers of 60 bits or more are escapes: they stand in a list behind the words, and
the word keeps their place in it. Words are grouped in blocks of BLOCK numbers that start
with a fresh word; the offsets of the blocks allow to decode any of them alone, and no word
depends on the one before it, so decoding is a few array steps for each selector.

Many lists are coded in one call, since their words are packed by the same array steps.
Layout of a list, all little-endian 64-bit: count of numbers, count of words, count of
escapes, word offset of each block, words, escapes.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS)
STRIDE = [*COUNTS.tolist(), 1]  # numbers in a word, by selector
BLOCK = 1024


def _steps(numbers: np.ndarray) -> np.ndarray:
    """For each place, the first selector whose slots hold the numbers from there on."""
    n = len(numbers)
    runs, size = {1: numbers}, 1
    while size < COUNTS[0]:  # highest number among the next 1, 2, 4, ... places
        longer = runs[size].copy()
        longer[:max(n - size, 0)] = np.maximum(longer[:max(n - size, 0)], runs[size][size:])
        size *= 2
        runs[size] = longer
    chosen = np.full(n, ESCAPE)
    for selector in range(ESCAPE - 1, -1, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        power = 1 << (count.bit_length() - 1)
        most, reach = runs[power].copy(), max(n - count + power, 0)
        most[:reach] = np.maximum(most[:reach], runs[power][count - power:])
        chosen[most < np.uint64(1 << width)] = selector
    return chosen


def encode(lists: list[np.ndarray]) -> list[bytes]:
    """Code each list of numbers."""
    if not lists:
        return []
    numbers = np.concatenate(lists).astype(np.uint64)
    chosen = _steps(numbers)
    step, first, block_ends, block_words, heads, end = np.array(STRIDE)[chosen].tolist(), [], [], [], [], 0
    for one in lists:
        start, end, begun, offsets = end, end + len(one), len(first), []
        for at in range(start, end, BLOCK):
            stop, offset = min(at + BLOCK, end), len(first)
            offsets.append(offset - begun)
            while at < stop:
                first.append(at)
                at += step[at]
            block_ends.append(stop)
            block_words.append(len(first) - offset)
        heads.append((begun, len(first), offsets))
    start = np.array(first, np.int64)
    selector, block_end = chosen[start], np.repeat(np.array(block_ends, np.int64), block_words)
    words = selector.astype(np.uint64) << np.uint64(60)
    escaped = selector == ESCAPE
    escapes, escapes_before = numbers[start[escaped]], np.concatenate([np.zeros(1, np.int64), np.cumsum(escaped)])
    for kind in np.unique(selector[~escaped]):
        mine = np.flatnonzero(selector == kind)
        for slot in range(COUNTS[kind]):
            place = start[mine] + slot
            inside = place < block_end[mine]  # a block's last word is filled up with zeros
            words[mine[inside]] |= numbers[place[inside]] << np.uint64(slot * WIDTHS[kind])
    out = []
    for one, (a, b, offsets) in zip(lists, heads):
        odd = escapes[escapes_before[a]:escapes_before[b]]
        if len(odd):
            words[a:b][escaped[a:b]] |= np.arange(len(odd), dtype=np.uint64)
        head = np.array([len(one), b - a, len(odd), *offsets], "<u8")
        out.append(head.tobytes() + words[a:b].astype("<u8").tobytes() + odd.astype("<u8").tobytes())
    return out


def decode(coded: list[bytes]) -> list[np.ndarray]:
    """The numbers of each coded list."""
    if not coded:
        return []
    words, escapes, blocks, ends, escape_base = [], [], [], [0], []
    n_words = n_escapes = 0
    for data in coded:
        raw = np.frombuffer(data, "<u8")
        total, size, odd = raw[:3].tolist()
        head = 3 - (-total // BLOCK)
        for number, offset in enumerate(raw[3:head].tolist()):
            blocks.append((n_words + offset, ends[-1] + number * BLOCK, min(ends[-1] + (number + 1) * BLOCK, ends[-1] + total)))
        words.append(raw[head:head + size])
        escapes.append(raw[head + size:])
        escape_base.append((size, n_escapes))
        ends.append(ends[-1] + total)
        n_words, n_escapes = n_words + size, n_escapes + odd
    word = np.concatenate(words)
    out = np.zeros(ends[-1], np.uint64)
    if blocks:
        opening, base, stop = np.array(blocks, np.int64).T
        of = np.repeat(np.arange(len(blocks)), np.diff(np.append(opening, n_words)))
        selector = (word >> np.uint64(60)).astype(np.int64)
        before = np.cumsum(np.array(STRIDE)[selector]) - np.array(STRIDE)[selector]
        start, stop = before - before[opening][of] + base[of], stop[of]
        for kind in np.unique(selector):
            mine = np.flatnonzero(selector == kind)
            if kind == ESCAPE:
                sizes, bases = zip(*escape_base)
                place = (word[mine] & np.uint64((1 << 60) - 1)).astype(np.int64) + np.repeat(bases, sizes)[mine]
                out[start[mine]] = np.concatenate(escapes)[place]
                continue
            mask = np.uint64((1 << int(WIDTHS[kind])) - 1)
            for slot in range(COUNTS[kind]):
                place = start[mine] + slot
                inside = place < stop[mine]
                out[place[inside]] = (word[mine[inside]] >> np.uint64(slot * WIDTHS[kind])) & mask
    return np.split(out, ends[1:-1])
