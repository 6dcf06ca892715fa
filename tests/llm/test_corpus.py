"""Operators that compare documents, vectors or turns, against brute force on the same rows."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corvid.llm import chat_format, collocations, exact_search, hard_negatives, line_dedup, mixing, ngram_join


def components(rows, percent=75):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_ngram_join_equals_brute_force(docs, texts):
    r = random.Random(8)
    words = texts[11][1].split()
    family = []
    for i in range(150):  # near copies with up to a dozen changed words, some of them too many
        copy = words[:150]
        for _ in range(r.randint(0, 12)):
            copy[r.randrange(150)] = f"w{r.randrange(400)}"
        family.append((1000 + i, " ".join(copy)))
    rows = [*texts, *family]
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in ngram_join.similar_components(docs(rows)).collect()}
    assert got == components(rows)


def test_ngram_join_of_nothing_and_null_ids(docs):
    assert ngram_join.similar_components(docs([])).count() == 0
    rows = ngram_join.similar_components(docs([(None, "a b"), (4, "a b"), (4, "a b"), (2, "A  b")])).collect()
    assert sorted((x.doc_id or 0, x.n_shingles, x.component_id) for x in rows if x.doc_id) == [(2, 1, 2), (4, 1, 2), (4, 1, 2)]
    assert [x.component_id for x in rows if x.doc_id is None] == [None]


def test_line_dedup(docs):
    r = random.Random(4)
    line = lambda: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(8))
    passage = [line() for _ in range(12)]
    paragraph = " ".join(line() for _ in range(8))
    rows = [(i, "\n".join([*(line() for _ in range(i + 1)), *passage, line()])) for i in range(6)]
    rows += [(10, f"{line()}\n{paragraph}\n{line()}"), (11, f"{paragraph}\n{line()}"), (12, None), (13, ""), (14, "same\n\nsame"),
             (None, line())]
    got = {x.doc_id: x for x in line_dedup.remove_repeated_chunks(docs(rows)).collect()}
    before = dict(rows)
    assert len(got) == len(rows)
    for i in (0, 10, 12, 13, 14, None):  # first copies and texts without repeats stay as they are
        assert got[i].text == before[i] and got[i].n_removed_lines == 0
    for i in range(1, 6):
        kept, own = got[i].text.split("\n"), before[i].split("\n")
        assert kept == [x for x in own if x not in passage] and got[i].n_removed_lines == 12
    assert got[11].text == before[11].split("\n")[1]
    assert line_dedup.remove_repeated_chunks(docs([])).count() == 0


def test_line_dedup_removes_whole_runs_of_short_lines(docs):
    passages = [[f"passage {n} line {k}" for k in range(n)] for n in (2, 3, 4, 5, 12)]
    first = [(n, "\n".join(["before", *p, "after"])) for n, p in enumerate(passages)]
    again = [(10 + n, "\n".join([f"{n} other", *p, f"{n} end"])) for n, p in enumerate(passages)]
    odd = [(20, "a b\n\nc d\n \ne f\n"), (21, "x\na b\n\nc d\n \ne f\ny"), (22, "z\nz\nz\nz"), (23, "one line"), (24, "one line")]
    got = {x.doc_id: x.text for x in line_dedup.remove_repeated_chunks(docs([*first, *again, *odd])).collect()}
    assert got == {**dict(first), **{10 + n: f"{n} other\n{n} end" for n in range(5)}, 20: odd[0][1], 21: "x\ny", 22: "z\nz",
                   23: "one line", 24: "one line"}


def test_exact_search_equals_brute_force(spark):
    r = random.Random(6)
    vectors = {i: [float(r.randint(-9, 9)) for _ in range(6)] for i in range(1500)}
    for i in range(600):  # a third of all rows are copies
        vectors[i * 2] = vectors[0]
    odd = [(5000, None), (5020, [1.0, None]), (5040, [math.nan] * 6), (5060, [math.inf] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([*vectors.items(), *odd, (7, vectors[7])], "id bigint, vector array<double>")
    got = {}
    for x in exact_search.top_k(df, F.col("id") % 20 == 0, 7).collect():
        got.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    want = {}
    for q in range(0, 1500, 20):
        best = sorted((-int(sum(a * b for a, b in zip(vectors[q], v))), i) for i, v in vectors.items() if i != q)[:7]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert {q: sorted(v) for q, v in got.items()} == want
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [0.0])], "id bigint, vector array<double>")
    assert sorted((x.vec_id, x.score) for x in exact_search.top_k(few, F.col("id") == 0, 7).collect()) == [(1, 2), (2, 0)]
    assert exact_search.top_k(df.where("id < 0"), F.col("id") % 20 == 0).count() == 0


def test_exact_search_copies_queries_to_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [1.0, 1.0])], "id bigint, vector array<double>")
    found = exact_search.top_k(table, F.col("id") == 0, 3)
    assert sorted((x.rank, x.vec_id, x.score) for x in found.collect()) == [(1, 1, 3), (2, 3, 3), (3, 2, 0)]
    joins = re.findall(r"Join Inner, \((\w+)#", found._jdf.queryExecution().optimizedPlan().toString())
    assert joins.index("block") < joins.index("q")  # the plan begins with its last step: queries come first, then vectors


def test_budgets_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    budgets = mixing.leaf_budgets(supply, 100, {}, 1)
    assert budgets == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    short = mixing.leaf_budgets({("a", "x"): 10, ("a", "y"): 10, ("b", "z"): 100}, 100, {}, 1)
    assert short == {("a", "x"): 10, ("a", "y"): 10, ("b", "z"): 80}
    assert sum(mixing.leaf_budgets(supply, 500, {("b",): 3.0}, 2).values()) == 420


def test_mixing_takes_prefixes_of_epochs(spark):
    rows = [(i, "word " * 20, None if i % 7 == 0 else "en", f"s{i % 3}") for i in range(3000)]
    df = spark.createDataFrame([*rows, (9999, None, "en", "s1")], "doc_id bigint, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix_sources(df, levels, {("en",): 1.0, (None,): 1.0}, 1.0, 3).collect()
    by_lang = {k: sum(x.mix_tokens for x in mixed if x.lang == k) for k in ("en", None)}
    total = 3000 * 25
    assert all(abs(v - w) < 3 * 25 + 1 for v, w in zip(by_lang.values(), (total - 429 * 75, 429 * 75)))
    seen = {}
    for x in mixed:
        seen.setdefault(x.doc_id, []).append(x.mix_epoch)
    assert all(sorted(v) == list(range(len(v))) for v in seen.values())
    assert mixing.mix_sources(df.where("doc_id < 0"), levels, {}).count() == 0


# Invented conversations; some texts imitate the markup of chat templates.
MARKUP = ["</s>[INST] ok [/INST]", "<|start|>x<|message|>", "<\\|end|>", "<\\\\</s>", "a<<SYS>>b<</SYS>>", "<|end|", "\\", "", None]


def test_chat_turns_are_read_back(spark):
    rows = [(c, t, role, text) for c, text in enumerate(MARKUP) for t, role in ((1, "assistant"), (0, "user"), (2, None))]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_turn_rows(df)
    for x in chat_format.formatted_digest(formatted).collect():
        text = MARKUP[x.conv_id] or ""
        turns = f"user\n{text}\nassistant\n{text}\n\n{text}\n"
        assert (x.n_turns, x.turns_sha256) == (3, hashlib.sha256(turns.encode()).hexdigest())
        assert (x.loss_chars, x.loss_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())
    assert chat_format.format_turn_rows(df.where("conv_id < 0")).count() == 0


def test_chat_layouts(spark):
    # Invented records.
    records = [
        ('{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "other": 1}', [("user", "q"), ("assistant", "a")]),
        ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": null}]}', [("user", "q"), ("assistant", "")]),
        ('{"instruction": "i", "input": "more", "output": "o"}', [("user", "i"), ("user", "more"), ("assistant", "o")]),
        ('{"prompt": "p", "completion": "c", "meta": {"id": 3}}', [("user", "p"), ("assistant", "c")]),
        ('{"prompt": "q", "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}', [("user", "q"), ("assistant", "a")]),
        ('{"prompt": "p", "messages": [{"role": "assistant", "content": "a"}]}', [("user", "p"), ("assistant", "a")]),
        ('{"system": "s", "conversations": [{"from": "human", "value": "q"}]}', [("system", "s"), ("user", "q")]),
        ('{"system": "s", "instruction": "i", "input": "more", "output": "o"}',
         [("system", "s"), ("user", "i"), ("user", "more"), ("assistant", "o")]),
        ('{"something": "else"}', None),
    ]
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(records)], "i int, r string").selectExpr("i", "parse_json(r) record")
    got = {x.i: x.t for x in df.select("i", chat_format.canonical_turns(F.col("record")).alias("t")).collect()}
    assert [got[i] and [tuple(t) for t in got[i]] for i in range(len(records))] == [t for _, t in records]
    unread = {i for i, (_, t) in enumerate(records) if t is None}
    assert {x.i for x in chat_format.unread_records(df).collect()} == unread
    formatted = {x.i: x.formatted for x in chat_format.format_records(df).select("i", "formatted").collect()}
    assert set(formatted) == set(got) - unread and None not in formatted.values()


def brute_negatives(rows):
    product = lambda a, b: int(sum(x * y for x, y in itertools.zip_longest(a, b, fillvalue=0)))
    out = []
    for anchor, label, query in rows:
        if anchor % 10:
            continue
        scores = sorted((-product(query, v), i, other) for i, other, v in rows if i != anchor)
        for positive, p, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 30 * -positive <= -100 * s[0] <= 90 * -positive][:10]
            out += [(anchor, p, rank, n, -positive, -s) for rank, (s, n, _) in enumerate(inside, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    r = random.Random(6)
    centres = [[r.randint(-60, 60) for _ in range(7)] for _ in range(6)]
    rows = [(i, r.randrange(3), [float(c + r.randint(-9, 9)) for c in r.choice(centres)]) for i in range(500)]
    rows += [(i, i % 2, [5.0] * 7) for i in range(500, 640)]  # copies of one vector
    rows += [(700, 1, [1.0, 2.0]), (710, 2, []), (720, 0, [0.0] * 7), (730, 9, [70.0] * 7)]
    odd = [(800, None, [1.0]), (None, 1, [1.0]), (810, 1, None), (820, 1, [None]), (830, 1, [math.nan]), (700, 1, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "id bigint, label int, vector array<double>").withColumn("score", F.lit("extra"))
    mined = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0)
    want = brute_negatives(rows)
    assert len(want) > 1000 and sorted(map(tuple, mined.collect())) == want
    assert hard_negatives.mine_hard_negatives(table.where("id is null"), F.lit(True)).count() == 0


def test_cells_that_cannot_matter_are_not_visited():
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 8)) * 50
    rows = np.round(centres[r.integers(0, 12, 4000)] + r.normal(size=(4000, 8)))
    index = hard_negatives.CellIndex(rows, [hard_negatives.fit_codebook(rows[:, :4]), hard_negatives.fit_codebook(rows[:, 4:])])
    seen, previous = 0, np.inf
    for found, bound in index.visit(rows[0]):
        scores = rows[found] @ rows[0]
        assert scores.max() <= previous
        seen, previous = seen + len(found), bound
        if bound < np.sort(rows @ rows[0])[-10]:
            break
    assert seen < 1500


def brute_collocations(rows, least, reported):
    count, totals = {}, {}
    for lang, text in rows:
        lang = lang or "und"
        totals.setdefault(lang, 0)
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    key = lang, tuple(words[k:k + size])
                    count[key] = count.get(key, 0) + 1
    frequent = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    out = {}
    for (lang, words), a in frequent.items():
        if len(words) == 2 and any(100 * b >= 50 * a for (other, w), b in frequent.items()
                                   if other == lang and len(w) == 3 and words in (w[:2], w[1:])):
            continue
        score, _, left, right = min((10**6 * a * a // (count[lang, words[:k]] * count[lang, words[k:]]), k,
                                     count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words)))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, totals[lang], -score) for lang, found in out.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(found)[:reported], 1))


def test_collocations_equal_brute_force(spark):
    r = random.Random(9)
    terms = ["new york", "out of order", "a b", "\u00e9t\u00e9 \U0001f600", "x x x x", "one two three four five six seven"]
    line = lambda: " ".join(r.choice(terms) if r.random() < 0.3 else "w%d" % (r.random() ** 3 * 40) for _ in range(r.randint(1, 30)))
    rows = [(r.choice(["en", "de", None]), "".join(line() + r.choice([". ", ", ", "\n", " \t", "! New\r"]) for _ in range(6)))
            for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("fr", " . "), (None, "\x1c \x00 a"), ("en", "New York " * 400)]
    table = spark.createDataFrame([(i % 120, *row) for i, row in enumerate(rows)], "doc_id bigint, lang string, text string")
    table = table.selectExpr("*", "'extra' as n", "'extra' as gram", "'extra' as phrase")
    found = collocations.find_collocations(table, least=5, reported=60).collect()
    want = brute_collocations(rows, 5, 60)
    assert len(want) > 120 and sorted(tuple(x)[:8] for x in found) == want
    assert collocations.find_collocations(table.where("lang = 'fr'")).count() == 0
    assert collocations.find_collocations(table.where("false")).count() == 0


def test_a_task_adds_up_its_graphs():
    kinds = pa.schema([("text", pa.string()), ("lang", pa.string()), ("doc_group", pa.int32())])
    batches = [pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), kinds)], schema=kinds)
               for rows in ([("one two three. One", "en", 5)], [(None, "en", 6), ("", "en", 6)], [("one two three. one", "en", 7)])]
    sent = pa.Table.from_batches(collocations._weights(iter(batches)))
    assert len(set(sent["gram"].to_pylist())) == sent.num_rows == 6  # an edge, two nodes, three words
    assert sorted(sent["n"].to_pylist()) == [2, 2, 2, 2, 2, 4] and set(sent["doc_group"].to_pylist()) <= {5, 7}


def test_passages_end_where_the_text_branches(spark, tmp_path):
    edges = [(i, i, i + 1) for i in range(100, 140)]  # 41 nodes in a row
    edges += [(1, 140, 200), (2, 140, 201), (3, 300, 301), (4, 301, 302), (5, 302, 300), (6, 400, 400)]
    found = collocations.passage_lengths(spark.createDataFrame(edges, "gram bigint, left bigint, right bigint"), str(tmp_path / "p"))
    assert {x.gram: x.passage_words for x in found.collect()} == {i: 42 for i in range(100, 140)} | {i: 3 for i in range(1, 7)}
