"""Operators on single documents, against plain Python on the same rows."""

import hashlib
import json
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corvid.llm import boosting, byte_bpe, jobs, licenses, pieces, quality, simple8b, token_counts, token_files, toxicity

BLANK = "\x20\x09-\x0d"


def odd_texts(n):
    """Made-up strings of letters, marks, white space of many kinds and token-like strings."""
    r = random.Random(1)
    pool = [chr(c) for c in (*range(0x250), 0x2028, 0x3000, 0x85, 0xA0, 0x1C, 0x300, 0x3A3, 0x1F600, 0x4E00, 0x2003, 0x205F)]
    pool += [" ", "\n", "'s", "  ", "<|endoftext|>"] * 50
    return ["".join(r.choices(pool, k=r.randint(0, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


def test_perfect_hash_finds_its_keys_only():
    for n in (0, 1, 7, 3000):
        keys = [b"%d" % i for i in range(n)]
        table = byte_bpe.PerfectHash(keys)
        assert [table.find(k) for k in keys] == list(range(n))
        assert n == 0 or table.find(b"other") is None
        assert sorted(k for k in table.keys) == sorted(keys)


def test_byte_bpe_equals_the_public_library(spark, docs, texts, vocabulary):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    public = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs(texts), vocabulary)
    got = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, vocabulary).collect()}
    for i, text in texts:
        assert got[i].token_ids == public.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    for with_ids in (True, False):
        for r in byte_bpe.check_documents(docs(texts), vocabulary, with_ids=with_ids).select("doc_id", "tokens.*").collect():
            text = dict(texts)[r.doc_id] or ""
            ids = public.encode_ordinary(text)
            assert not with_ids or r.token_ids == ids
            assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
            assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    odd = odd_texts(2000)
    got = [ids[a:b].tolist() for ids, starts in pieces.sequences(pa.array(odd), vocabulary.encode_words)
           for a, b in zip(starts, starts[1:])]
    assert got == list(map(public.encode_ordinary, odd))


def test_token_counts_equal_the_public_library(docs, texts):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [*texts, *enumerate(odd_texts(2000), 1000), (900, "x" * 5000), (901, " <|endoftext|>a<|endoftext|><|endoftext|> ")]
    with open(path) as f:
        got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs(rows), f.read()).collect()}
    assert got == {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in rows}


def test_merging_takes_the_lowest_rank_first():
    vocabulary = {c: i for i, c in enumerate(["a", "b", "b.", "ab", "ab.", "bb.", "a.", "aa", "aa.", "aaa."])}
    definition = {"model": {"type": "BPE", "vocab": vocabulary, "end_of_word_suffix": ".",
                            "merges": [["b", "b."], ["a", "b"], ["a", "a"], ["a", "a."]]},
                  "pre_tokenizer": {"type": "Whitespace"}, "added_tokens": [], "version": "1.0", "normalizer": None,
                  "post_processor": None, "decoder": None, "truncation": None, "padding": None}
    counter = token_counts.MergeCounter(json.dumps(definition))
    assert counter.count(["abb", "aaa", " ab  b", "", "aaaa a"]).tolist() == [2, 2, 3, 0, 3]


def test_pieces_join_to_the_texts(texts):
    rows = [*(t for _, t in texts), *odd_texts(500), None, ""]
    found = pieces.cut(pa.array(rows)[3:])
    for text, a, b in zip(rows[3:], found.before, found.before[1:]):
        assert "".join(found.distinct[i] for i in found.which[a:b]) == (text or "")


def test_simple8b_round_trip():
    r = np.random.default_rng(0)
    lists = [r.integers(0, 2**63, int(r.integers(0, n)), dtype=np.uint64) >> np.uint64(r.integers(0, 64))
             for n in (2, 50, 3000) for _ in range(200)]
    lists.append(np.array([0, 2**64 - 1, 5, 2**60, 2**60 - 1], np.uint64))
    for got, want in zip(simple8b.decode(simple8b.encode(lists)), lists, strict=True):
        assert np.array_equal(got, want)


def test_token_files(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("word_bpe_49k.json")
    with open(path) as f:
        token_files.write_token_files(docs(texts), f.read(), f"{tmp_path}/files")
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/files").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in sorted(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    stored = spark.read.parquet(f"{tmp_path}/files").where("doc_id = 3").select(token_files.token_ids("coded").alias("x"))
    assert stored.first().x == [*tokenizer.encode("one", add_special_tokens=False).ids, 2]


def plain_counts(text):
    words = re.findall(f"[^{BLANK}]+", text or "")
    places, lines, seen = {}, 0, set()
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    for line in (text or "").split("\n"):
        if re.search(f"[^{BLANK}]", line):
            lines += line in seen
            seen.add(line)
    again = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), lines, len(again)


def test_words_are_encoded_once_and_as_the_public_library_does():
    from tokenizers import Tokenizer

    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    words = list(dict.fromkeys(w for text in odd_texts(300) for w in pieces.cut(pa.array([text])).distinct))
    words += ["a</w>", "don't,", "\u00c9t\u00c9", "x" * 100]
    expected = [x.ids for x in Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)]
    encoder, calls = token_files.word_encoder(definition), []
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder(words)] == expected
    library = encoder.encode
    encoder.encode = lambda texts, **options: calls.extend(texts) or library(texts, **options)
    again = token_files.word_encoder(definition)(words)
    encoder.encode = library
    assert [np.frombuffer(x, np.int32).tolist() for x in again] == expected
    assert set("".join(calls).split()) <= {"x" * 100}  # long words are not remembered


def test_statistics_of_many_texts_need_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 977}" for j in range(600)) for i in range(2500)])  # about 7 MB
    tracemalloc.start()
    try:
        quality.statistics(texts)
        assert tracemalloc.get_traced_memory()[1] < 120_000_000
    finally:
        tracemalloc.stop()


def test_quality_statistics_and_rules(docs, texts):
    rows = [*texts, (900, "again and again and " * 40), (901, "x\n" * 70)]
    for r in quality.apply_rules(docs(rows), None).select("doc_id", "quality_rules.*").collect():
        want = plain_counts(dict(rows)[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)


def test_quality_training(spark, docs, texts):
    junk = [(i + 500, "BUY!! NOW!! " * (20 + i)) for i in range(60)]
    labels = spark.createDataFrame([*((i, 1) for i, _ in texts), *((i, 0) for i, _ in junk), (None, 1), (3, None)],
                                   "doc_id bigint, quality int")
    model = quality.train(docs([*texts, *junk]), labels)
    scores = quality.statistics(__import__("pyarrow").array([t for _, t in junk]))
    assert (model.score(np.stack([scores[k] for k in quality.SHARES], 1).astype(float)) < 0.5).all()
    assert quality.train(docs(texts), labels.where("quality = 1")) is None
    assert quality.train(docs([]), labels) is None


def test_boosting_is_monotone():
    r = np.random.default_rng(2)
    rows = r.normal(size=(4000, 3))
    labels = (rows[:, 0] + np.sin(3 * rows[:, 1]) + r.normal(size=4000) * 0.3 < 0).astype(float)
    model = boosting.fit(rows, labels, np.array([-1, 0, 0]))
    held = r.normal(size=(500, 3))
    assert ((model.score(held) > 0.5) == (held[:, 0] + np.sin(3 * held[:, 1]) < 0)).mean() > 0.85
    line = np.repeat(held[:20], 50, 0)
    line[:, 0] = np.tile(np.linspace(-3, 3, 50), 20)
    assert (np.diff(model.score(line).reshape(20, 50)) <= 1e-12).all()


def test_licenses(docs, texts):
    split = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    notice = (700, "Intro. " + licenses.NOTICES["mit-notice"].replace("free of", "wholly free of") + " More.")
    rows = [*texts, notice]
    got = {r.doc_id: r for r in licenses.scan_licenses(docs(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = re.findall(split, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(k, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
                 for k in range(len(words)) if words[k:k + len(p)] == p]
        r, starts = got[i], [k for k, _ in found]
        assert (r.n_words, r.n_base) == (len(words), len(found)), text
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if found else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[700].labels == "mit-notice" and got[700].score > 0.75
    assert got[11].labels == "" and got[11].score == 0


def test_toxicity_on_held_out_texts(spark, docs):
    # Invented texts; mild insults stand for toxic language.
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefghiklmnoprstuv", k=r.randint(2, 9))) for _ in range(400)]
    insults = ["nincompoop", "blockhead", "numbskull", "dunderhead"]

    def text(toxic):
        words = r.choices(vocabulary, k=r.randint(60, 200))
        return " ".join(r.choice(insults) if toxic and r.random() < 0.05 else w for w in words)

    rows = [(i, text(i % 3 == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows[:600]], "doc_id bigint, toxic int")
    model = toxicity.train(docs(rows), labels)
    got = {x.doc_id: x.toxicity for x in toxicity.score_documents(docs([*rows, (-1, None), (-2, "")]), model).collect()}
    held = range(600, 900)
    assert np.mean([(got[i] >= 0.7) == (i % 3 == 0) for i in held]) > 0.9
    assert got[-1] == got[-2] < 0.5
    empty = toxicity.train(docs([]), labels)
    assert toxicity.score_documents(docs([]), empty).count() == 0


def test_repeated_words_cover_a_notice_once(docs):
    rows = [(1, "All rights all rights all rights"), (2, "All rights reserved.")]
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs(rows)).collect()} == {1: "", 2: "all-rights-reserved"}
