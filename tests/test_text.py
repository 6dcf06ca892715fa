import os
import re

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck_rows, spark_rows
from corvid.functions.text import normalize_text
from corvid.operators import text as ops
from corvid.plans import text as plans
from corvid.sources.files import read_counts, read_frequencies, write_results


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "b", i, x) for i, x in enumerate(lines)],
                                 "line_id bigint, book string, line_no int, line string")


def test_counts_and_frequencies_of_a_few_lines(spark):
    lines = lines_df(spark, ["red fish eats blue fish", "red fish sleeps", "red moon"])
    counts = ops.bigram_count(lines)
    assert {(r.left_word, r.right_word): r.n for r in counts.collect()} == {
        ("red", "fish"): 2, ("red", "moon"): 1, ("fish", "eats"): 1, ("fish", "sleeps"): 1, ("eats", "blue"): 1, ("blue", "fish"): 1}
    freq = {(r.left_word, r.right_word): r.freq for r in ops.bigram_frequency(counts).collect()}
    assert freq[("red", "fish")] == 2 / 3 and freq[("fish", "eats")] == 0.5 and freq[("blue", "fish")] == 1.0
    report = {(r.left_word, r.right_word): r.value for r in ops.frequency_report(ops.bigram_frequency(counts)).collect()}
    assert len(report) == 6 + 4 and report[("red", "")] == 3 and ("moon", "") not in report
    assert {r.word: r.n for r in ops.word_count(lines).collect()}["fish"] == 3


def test_raw_tokens_keep_unicode_spaces_and_punctuation(spark):
    lines = lines_df(spark, ["a b  c\td\r", None, "", "   ", "\"Word word, word's"])
    words = sorted(r.word for r in ops.raw_tokens(lines).collect())
    assert words == ["\"Word", "a b", "c", "d", "word's", "word,"]


def test_normalization_cases(spark):
    # Lines made up for the rules: case, punctuation, digits, accents, inner and outer blanks.
    cases = [("  Seven o'clock: TEA & cake ", "seven oclock tea  cake"), ("re-use_it?", "reuseit"), ("Zoë\t9", "zo\t9"),
             (None, None), (" \t ", "")]
    df = spark.createDataFrame([(x,) for x, _ in cases], "line string")
    assert [r[0] for r in df.select(normalize_text("line")).collect()] == [y for _, y in cases]
    words = ops.word_count_normalized(lines_df(spark, ["Plum, fig; PLUM!", "fig plum quince"]))
    assert {r.word: r.n for r in words.collect()} == {"plum": 3, "fig": 2, "quince": 1}
    mean = ops.mean_word_frequency(words).first()
    assert (mean.n_total, mean.n_unique, mean["mean"]) == (6, 3, 2.0)


def test_bigram_laws(spark):
    lines = lines_df(spark, ["a b c a b", "one", "", None, "a b"])
    counts = ops.bigram_count(lines)
    assert counts.agg(F.sum("n")).first()[0] == 7 - 2  # tokens - non-empty lines
    merged = ops.merge_stripes(ops.bigram_stripes(counts))
    assert spark_rows(merged) == spark_rows(counts)
    dist = ops.successor_distributions(counts).collect()
    for r in dist:
        assert abs(sum(r.stripe.values()) - 1) < 1e-12


def test_number_rows_is_gap_free(spark):
    df = spark.range(0, 1000, 3).withColumnRenamed("id", "line_id").repartition(7)
    out = ops.number_rows(df, ["line_id"], "position", partitions=5)
    rows = sorted((r.line_id, r.position) for r in out.collect())
    assert [p for _, p in rows] == list(range(len(rows)))


def test_publish_and_reload_round_trip(spark, tmp_path):
    lines = lines_df(spark, ['say "hi" there', "it was the the end", "x"])
    path = str(tmp_path / "freq")
    plans.publish_bigram_frequencies(lines, path)
    back = spark_rows(read_frequencies(spark, path))
    expect = spark_rows(ops.frequency_report(ops.bigram_frequency(ops.bigram_count(lines))))
    assert back == expect
    assert any(r[1] == "" for r in back) and any('"' in r[0] + r[1] for r in back)
    # each file holds whole left words, total row first
    texts = [open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-")]
    assert "the\t\t" in "".join(texts)


def test_reload_fails_on_wrong_width(spark, tmp_path):
    path = tmp_path / "counts"
    path.mkdir()
    (path / "part-00000").write_text("a\t1\nb\t2\textra\n")
    (path / "_ignored").write_text("not\ta\tcount\tline\n")
    with pytest.raises(Exception):
        read_counts(spark, str(path), ["word"]).collect()


def test_write_results_sorts_each_file(spark, tmp_path):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "word string, n bigint")
    path = str(tmp_path / "out")
    write_results(df, path, ["word"], ["n"], num_files=1)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text == "a\t2\nb\t1\nc\t3\n"


@pytest.mark.parametrize("name,sql", [
    ("word_count_job", plans.RAW_WORD_COUNTS_SQL),
    ("bigram_count_stripes_job", plans.BIGRAM_COUNTS_SQL),
    ("bigram_frequency_stripes_job", plans.FREQUENCY_REPORT_SQL),
    ("followers_of_the", plans.FOLLOWERS_OF_THE_SQL),
    ("range_totals", plans.RANGE_TOTALS_SQL),
    ("normalized_lines", plans.NORMALIZED_LINES_SQL),
    ("numbered_lines", plans.NUMBERED_LINES_SQL),
    ("word_counts_by_book", plans.WORD_COUNTS_BY_BOOK_SQL),
    ("top_successors", plans.TOP_SUCCESSORS_SQL),
    ("greatest_tokens", plans.GREATEST_TOKENS_SQL),
    ("normalized_word_count_job", plans.TOP_NORMALIZED_WORDS_SQL),
])
def test_text_queries_match_sql(spark, data_root, name, sql):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        got = spark_rows(getattr(plans, name)(spark, folder))
        assert_same_rows(got, duck_rows(sql, folder, ["book_lines"]))


def test_association_queries_match_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = f"{data_root}/{sf}"
        for name, sql in (("collocations_job", plans.COLLOCATIONS_SQL), ("stripe_merge_check", plans.STRIPE_MERGE_CHECK_SQL),
                          ("vocabulary_by_language_job", plans.VOCABULARY_BY_LANGUAGE_SQL)):
            assert_same_rows(spark_rows(getattr(plans, name)(spark, folder)), duck_rows(sql, folder, ["book_lines", "documents"]))


def test_pair_lift(spark):
    lines = spark.createDataFrame([("A b - a b",), ("b",), (None,)], "line string")
    found = {(r.left_word, r.right_word): (r.n, r.expected, r.lift) for r in ops.pair_lift(ops.normalized_bigrams(lines)).collect()}
    assert found == {("a", "b"): (2, 4 / 3, 1.5), ("b", "a"): (1, 1 / 3, 3.0)}
    assert ops.pair_lift(ops.normalized_bigrams(lines.where("false"))).count() == 0


def test_vocabulary_keeps_every_script(spark):
    docs = spark.createDataFrame([("de", "Größe, größe l’été!"), ("de", "Größe"), (None, "Été été 123\u2003Ελλάδα"), ("x", None)],
                                 "lang string, text string")
    found = {(r.lang, r.word): (r.n, r.n_docs, r.share) for r in ops.vocabulary_by(docs, "lang", "text").collect()}
    assert found == {("de", "größe"): (3, 2, 0.75), ("de", "lété"): (1, 1, 0.25), (None, "été"): (2, 1, 0.5),
                     (None, "123"): (1, 1, 0.25), (None, "ελλάδα"): (1, 1, 0.25)}


def test_a_wrong_stripe_is_found(spark):
    lines = spark.createDataFrame([("x", "a b a b"), ("y", "a b"), ("y", "c d")], "book string, line string")
    stripes = spark.createDataFrame([("a", {"b": 2}), ("a", {"b": 1}), ("b", {"a": 2})], "left_word string, stripe map<string,bigint>")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in ops.compare_stripes(stripes, ops.bigram_count(lines)).collect()}
    assert found == {("a", "b"): (2, 3, 3, True), ("b", "a"): (1, 2, 1, False), ("c", "d"): (0, 0, 1, False)}


def test_text_folder_is_numbered_across_tasks(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "deeper").mkdir(parents=True)
    texts = {"a.txt": "".join(f" line {i} \t" + "\n\r\n\r"[i % 3:][:1 + (i % 3 == 1)] for i in range(3000)), "b.txt": "\n\nx", "c.txt": ""}
    for name, body in texts.items():
        (folder / ("deeper" if name == "b.txt" else "") / name).write_bytes(body.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = spark_rows(plans.load_text_folder(spark, str(folder)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    split = lambda body: re.sub("\r\n|\r", "\n", body).removesuffix("\n").split("\n") if body else []
    assert got == sorted((name, i, line) for name, body in texts.items() for i, line in enumerate(split(body)))
