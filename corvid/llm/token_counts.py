"""Token counts of texts by byte-pair merging, without producing token ids.

A tokenizer's definition (the JSON of the public ``tokenizers`` format, a BPE model) names its
merges in order of rank. A word starts as one symbol for each character. The symbols form a
linked list, and a heap always yields the adjacent pair of lowest rank (the leftmost of
equals); each merge leaves one symbol less, so a word has as many tokens as it had symbols,
less the merges. Distinct words are counted once and remembered.

NULL and empty texts have 0 tokens; texts are read whole, however long. The strings of added
tokens, such as an end mark, count as one token wherever they occur in a text, as the public
library reads them by default; no begin or end token is added.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from corvid.llm.pieces import Memo, totals

_counters: dict[str, MergeCounter] = {}  # one for each tokenizer, kept while the Python worker lives


class MergeCounter:
    """Number of tokens of a text under a BPE tokenizer definition."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        if model["type"] != "BPE" or model.get("byte_fallback") or any(t["single_word"] or t["normalized"] for t in added):
            raise ValueError("expected a BPE model whose added tokens are matched as they are written")
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.added = re.compile("|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"]))) or r"(?!)")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.symbols = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.made = [self.symbols[a + b] for a, b in pairs]
        self.memo = Memo(self.count_word)
        self.rank = {self._key(self.symbols[a], self.symbols[b]): i for i, (a, b) in enumerate(pairs)}

    @staticmethod
    def _key(left: int, right: int) -> int:
        return left << 32 | right

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; texts may hold white space and added tokens."""
        cuts = np.ones(len(texts), np.int64)
        if self.added.search("\n".join(texts)):
            between = [self.added.split(text) for text in texts]
            cuts, texts = np.array(list(map(len, between))), [part for b in between for part in b]
        owner, stripped = np.repeat(np.arange(len(cuts)), cuts), [text.strip(" \t\n\v\f\r") for text in texts]
        some = [i for i, text in enumerate(stripped) if text]
        # All go through the library's normalizer and splitter at once, with white space between them.
        parts, normalized = [stripped[i] for i in some], self.normalizer.normalize_str if self.normalizer else str
        whole = normalized("\n".join(parts))
        each = re.split("[ \n]", whole)
        if len(each) != len(parts):  # some have white space inside
            each = list(map(normalized, parts))
            whole = "\n".join(each)
        found = self.splitter.pre_tokenize_str(whole) if parts else []
        starts = np.fromiter((span[0] for _, span in found), np.int64, len(found))
        counts = np.fromiter((self.memo[word] for word, _ in found), np.int64, len(found))
        part = np.searchsorted(np.cumsum(np.fromiter(map(len, each), np.int64, len(each)) + 1), starts, "right")
        return cuts - 1 + np.bincount(owner[np.array(some, np.int64)[part]], counts, len(cuts)).astype(np.int64)

    def count_word(self, word: str) -> int:
        """Symbols less merges. A symbol is known by its start: ``after`` and ``before`` link it
        to its neighbours, ``pair`` has the rank of its merge with the next one. Heap entries
        hold rank and start in one number; those whose rank is no longer the pair's are stale."""
        n, rank_of = len(word), self.rank.get
        symbol = [self.symbols[c] for c in word[:-1]]
        symbol.append(self.symbols[word[-1] + self.suffix])
        pair = [rank_of(a << 32 | b, -1) for a, b in zip(symbol, symbol[1:])]
        pair.append(-1)
        heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
        heapify(heap)
        after, before, merges = list(range(1, n + 1)), list(range(-1, n - 1)), 0
        while heap:
            rank, start = divmod(heappop(heap), n)
            if pair[start] != rank:
                continue
            merges += 1
            gone = after[start]
            after[start] = right = after[gone]
            symbol[start], pair[gone], pair[start] = self.made[rank], -1, -1
            if right < n:
                before[right] = start
                pair[start] = rank = rank_of(symbol[start] << 32 | symbol[right], -1)
                if rank >= 0:
                    heappush(heap, rank * n + start)
            left = before[start]
            if left >= 0:
                pair[left] = rank = rank_of(symbol[left] << 32 | symbol[start], -1)
                if rank >= 0:
                    heappush(heap, rank * n + left)
        return n - merges


def count_tokens(docs: DataFrame, definition: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every whole text in column ``to`` (replaced if it exists)."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # as large as the tokenizer's file

    @F.arrow_udf(LongType())
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if shared.value not in _counters:
            _counters[shared.value] = MergeCounter(shared.value)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *totals(texts, _counters[shared.value].count)]))

    return docs.withColumn(to, counted(text))
