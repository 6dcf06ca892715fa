"""Toxicity by compression distance: which of two zstandard dictionaries fits a text better?

One dictionary is trained on ordinary text. The other has, behind the same content, the
vocabulary that toxic text adds to it. Every window of a text is compressed with both;
the bytes saved by the toxic dictionary are its evidence, and a logistic curve fitted to
the labelled sample turns a document's evidence into a score.

Zeros fill the place of the addition in the ordinary dictionary: the common content then
lies at the same distances in both, and ordinary text compresses to the same length. Literals stay uncompressed, which makes lengths
exact to the byte.

NULL and empty texts have no evidence and get the score of a text without any.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: At most so many labelled texts of each class are read for training, of so many characters.
TRAINING_TEXTS = 3000
TRAINING_CHARS = 200_000

ORDINARY_BYTES = 14_000
TOXIC_BYTES = 14_000
WINDOW, OVERLAP = 300, 16
SAMPLE = 2000  # bytes of each ordinary training text that its dictionary is trained on; scoring reads whole texts

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=18, chain_log=6, search_log=1, min_match=6, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=0, write_dict_id=0)
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=shared, compression_params=settings)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.ordinary), _compressor(self.toxic)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_curve(evidence) @ self.weights, -30, 30)))


def evidence(text: str | None, ordinary, toxic) -> tuple[float, float, float]:
    """Most bytes saved in a window, bytes saved in all, and the text's length."""
    raw = (text or "").lower().encode()
    saved = [len(ordinary.compress(part)) - len(toxic.compress(part))
             for part in (raw[i:i + WINDOW] for i in range(0, len(raw), WINDOW - OVERLAP))]
    return max(saved, default=0), sum(x for x in saved if x > 0), len(raw)


def _curve(rows: np.ndarray) -> np.ndarray:
    most, total, size = np.asarray(rows, float).reshape(-1, 3).T
    return np.stack([np.ones(len(most)), np.clip(most, 0, 12), np.log1p(np.maximum(total, 0)),
                     np.clip(1000 * total / (size + 200), 0, 20)], 1)


def toxic_vocabulary(toxic: list[bytes], ordinary: list[bytes], contexts: int = 4, times: float = 30) -> list[bytes]:
    """Words that toxic texts use after many different words, and ordinary ones hardly use.
    Counting contexts instead of texts keeps near copies of one text from adding its words."""
    usual = Counter(w for text in ordinary for w in set(WORDS.findall(text)))
    before = defaultdict(set)
    for text in toxic:
        words = WORDS.findall(text)
        for left, word in zip([b"", *words], words):
            before[word].add(left)
    contexts = max(contexts, len(toxic) // 100)
    level = times * len(toxic) / max(len(ordinary), 1)
    return sorted((w for w, seen in before.items() if len(seen) >= contexts and len(seen) > level * (usual[w] + 0.3)),
                  key=lambda w: (len(before[w]), w))


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from three quarters of the texts, the curve from the rest."""
    bad, good = ([t.lower().encode() for i, t in enumerate(texts) if i % 4] for texts in (toxic, ordinary))
    try:
        common = zstandard.train_dictionary(ORDINARY_BYTES + 2000, [t[:SAMPLE] for t in good]).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:  # too few samples for the trainer: the text itself serves
        common = b" ".join(good)[-ORDINARY_BYTES:].rjust(64)
    added = (b" " + b" ".join(toxic_vocabulary(bad, good)) + b" ")[-TOXIC_BYTES:]
    model = ToxicityModel(common + bytes(len(added)), common + added, np.zeros(4))
    pair = model.compressors()
    rows = _curve(np.array([evidence(t, *pair) for t in [*toxic[::4], *ordinary[::4]]], float))
    truth = np.array([1.0] * len(toxic[::4]) + [0.0] * len(ordinary[::4]))
    for _ in range(50):  # Newton steps of a ridge logistic regression
        chance = 1 / (1 + np.exp(-np.clip(rows @ model.weights, -30, 30)))
        slope = rows.T @ (truth - chance) - 0.1 * model.weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(4)
        model.weights = model.weights + np.linalg.solve(curve, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on at most ``limit`` texts of each class that ``labels`` (doc_id, toxic) marks,
    drawn by a hash of their id; texts beyond TRAINING_CHARS characters are not drawn."""
    marked = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    texts = {}
    for kind in (0, 1):
        drawn = marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        rows = (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
                .join(F.broadcast(drawn.select("doc_id")), "doc_id")  # at most ``limit`` ids
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
        texts[kind] = [r.text for r in rows.collect()]
    return fit(texts[1], texts[0])


def scorer(model: ToxicityModel):
    """A column function text -> score from 0 to 1."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = model.compressors()
        for texts in batches:
            yield pa.array(model.score(np.array([evidence(t.as_py(), *pair) for t in texts], float).reshape(-1, 3)))

    return score


def score_documents(docs: DataFrame, model: ToxicityModel, to: str = "toxicity") -> DataFrame:
    """``docs`` with the score of every whole text in column ``to`` (replaced if it exists)."""
    return docs.withColumn(to, scorer(model)("text"))
