"""Text jobs over a folder holding the ``book_lines`` table.

Each function named after a report takes ``(spark, data_dir)``; the ``publish_*`` jobs
take DataFrames and an output folder and replace that folder on every run. The
``*_SQL`` constants state the same results in plain SQL over a ``book_lines`` view;
the tests run them in DuckDB against the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import format_pair, normalize_text
from corvid.operators import text as ops
from corvid.operators.relational import totals
from corvid.session import work_path
from corvid.sources.files import (number_file_lines, read_counts, read_frequencies, read_table,
                                  write_results)


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


# ----------------------------------------------------------------------------- publishing jobs

def publish_word_counts(lines: DataFrame, path: str, num_files: int | None = None) -> None:
    """Count raw tokens and publish ``word TAB n`` lines, each file sorted by word."""
    write_results(ops.word_count(lines), path, ["word"], ["n"], num_files)


def publish_bigram_counts(lines: DataFrame, path: str, num_files: int | None = None) -> None:
    """Count raw-token bigrams and publish ``left TAB right TAB n`` lines."""
    write_results(ops.bigram_count(lines), path, ["left_word", "right_word"], ["n"], num_files)


def publish_bigram_counts_via_stripes(lines: DataFrame, path: str,
                                      num_files: int | None = None) -> None:
    """The same bigram counts through the stripe form: one successor map per book and
    left word, merged key by key into one flat count per bigram."""
    per_book = (ops.bigrams(lines, keep=["book"])
                .groupBy("book", "left_word", "right_word").agg(F.count(F.lit(1)).alias("n")))
    merged = ops.merge_stripes(ops.bigram_stripes(per_book, by=["book"]))
    write_results(merged, path, ["left_word", "right_word"], ["n"], num_files)


def publish_bigram_frequencies(lines: DataFrame, path: str, num_files: int | None = None) -> None:
    """Publish each left word's total row (empty right word) followed by its successor
    probabilities; all rows of one left word land in one file."""
    report = ops.frequency_report(ops.bigram_frequency(ops.bigram_count(lines)))
    write_results(report, path, ["left_word", "right_word"], ["value"], num_files)


def publish_bigram_frequencies_via_stripes(lines: DataFrame, path: str,
                                           num_files: int | None = None) -> None:
    """The frequency table computed from per-left-word successor maps."""
    dist = ops.successor_distributions(ops.bigram_count(lines))
    report = ops.frequency_report_from_stripes(dist)
    write_results(report, path, ["left_word", "right_word"], ["value"], num_files)


def load_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of text files into a table of numbered lines and return that table."""
    base = work_path(spark, "text-folder")
    number_file_lines(spark, folder, f"{base}/read").write.parquet(f"{base}/lines")
    return spark.read.parquet(f"{base}/lines")


# ----------------------------------------------------------------------------- analyzers

def _with_summary(top: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach the one-row summary to every top-k row as literal columns. Computing the
    summary reads (and checks the width of) every reloaded line."""
    row = summary.first()
    return top.select("*", *[F.lit(row[c]).cast("bigint").alias(c) for c in summary.columns]).orderBy("rank")


def analyze_word_counts(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Top-k words of a published word-count folder with the folder's summary."""
    counts = read_counts(spark, path, ["word"])
    return _with_summary(ops.top_words(counts, k), ops.word_summary(counts))


def analyze_bigram_counts(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Top-k bigrams of a published bigram-count folder with the folder's summary."""
    counts = read_counts(spark, path, ["left_word", "right_word"])
    return _with_summary(ops.top_bigrams(counts, k), ops.word_summary(counts))


def analyze_bigram_frequencies(spark: SparkSession, path: str, word: str = "the",
                               k: int = 10) -> DataFrame:
    """The total row of ``word`` (rank 0) and its k likeliest successors (rank 1..k)."""
    freq = read_frequencies(spark, path).where(F.col("left_word") == word)
    # Every line is still checked for its width: the count below reads all of them.
    total = freq.where(F.col("right_word") == "").select(
        F.lit(0).alias("rank"), "left_word", "right_word", "value")
    probs = freq.where(F.col("right_word") != "")
    from pyspark.sql import Window

    order = [F.desc("value"), F.desc("right_word")]
    top = probs.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return total.unionByName(top.select("rank", "left_word", "right_word", "value"))


# ----------------------------------------------------------------------------- reports by name

def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw-token counts of the books, then return the published rows."""
    path = work_path(spark, "word-counts")
    publish_word_counts(book_lines(spark, data_dir), path)
    return read_counts(spark, path, ["word"])


def bigram_count_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bigram counts (pairs form), then return the published rows."""
    path = work_path(spark, "bigram-counts")
    publish_bigram_counts(book_lines(spark, data_dir), path)
    return read_counts(spark, path, ["left_word", "right_word"])


def bigram_count_stripes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bigram counts computed through stripes, then return the published rows."""
    path = work_path(spark, "bigram-counts-stripes")
    publish_bigram_counts_via_stripes(book_lines(spark, data_dir), path)
    return read_counts(spark, path, ["left_word", "right_word"])


def bigram_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frequency table (pairs form), then return the published rows."""
    path = work_path(spark, "bigram-frequencies")
    publish_bigram_frequencies(book_lines(spark, data_dir), path)
    return read_frequencies(spark, path)


def bigram_frequency_stripes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the frequency table (stripes form), then return the published rows."""
    path = work_path(spark, "bigram-frequencies-stripes")
    publish_bigram_frequencies_via_stripes(book_lines(spark, data_dir), path)
    return read_frequencies(spark, path)


def normalized_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent normalised words as ``word: n`` display lines."""
    top = ops.top_words(ops.word_count_normalized(book_lines(spark, data_dir)), 10)
    return top.select("rank", "word", "n", format_pair("word", "n").alias("display"))


def range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, sum of line numbers, and the sum over those divisible by 7, in one pass."""
    lines = read_table(spark, data_dir, "book_lines").select(F.col("line_no").cast("bigint").alias("line_no"))
    return totals(lines, "line_no", F.col("line_no") % 7 == 0).withColumn("total", F.coalesce("total", F.lit(0)))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring normalised words with how much oftener they meet than chance would have it."""
    return ops.pair_lift(ops.normalized_bigrams(book_lines(spark, data_dir)))


def vocabulary_by_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of documents in any script, counted language by language."""
    return ops.vocabulary_by(read_table(spark, data_dir, "documents"), "lang", "text")


def stripe_merge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigram counts merged from the stripes of each book beside counts of all pairs at once."""
    lines = book_lines(spark, data_dir)
    per_book = ops.bigrams(lines, keep=["book"]).groupBy("book", "left_word", "right_word").agg(F.count("*").alias("n"))
    return ops.compare_stripes(ops.bigram_stripes(per_book, by=["book"]), ops.bigram_count(lines))


def followers_of_the(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most often follow 'the', with their probabilities."""
    return ops.followers(book_lines(spark, data_dir), "the", 10)


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book line in normalised form."""
    return book_lines(spark, data_dir).select("line_id", normalize_text("line").alias("text"))


def normalized_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every normalised word."""
    return ops.word_count_normalized(book_lines(spark, data_dir))


def token_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case form and length of every distinct normalised word."""
    return ops.token_forms(ops.normalized_tokens(book_lines(spark, data_dir)))


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based positions in line order with a 'position: normalised line' string."""
    lines = book_lines(spark, data_dir).select("line_id", "line")
    numbered = ops.number_rows(lines, ["line_id"], "position")
    return numbered.select("line_id", "position",
                           F.concat(F.col("position").cast("string"), F.lit(": "),
                                    normalize_text("line")).alias("display"))


def word_counts_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised word: its per-book counts and their sum."""
    return ops.word_counts_by_book(book_lines(spark, data_dir))


def mean_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average occurrences per distinct normalised word."""
    return ops.mean_word_frequency(ops.word_count_normalized(book_lines(spark, data_dir)))


def bigram_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One successor-count map per left word."""
    return ops.bigram_stripes(ops.bigram_count(book_lines(spark, data_dir)))


def bigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bigram with count, left total and conditional probability."""
    return ops.bigram_frequency(ops.bigram_count(book_lines(spark, data_dir)))


def successor_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each left word's total and successor-probability map."""
    return ops.successor_distributions(ops.bigram_count(book_lines(spark, data_dir)))


def top_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word, the ten likeliest following words."""
    freq = ops.bigram_frequency(ops.bigram_count(book_lines(spark, data_dir)))
    return ops.top_successors(freq, 10)


def word_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size, raw-token total and words seen once, straight from the books."""
    return ops.word_summary(ops.word_count(book_lines(spark, data_dir)))


def bigram_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bigrams, bigram total and bigrams seen once, straight from the books."""
    return ops.word_summary(ops.bigram_count(book_lines(spark, data_dir)))


def greatest_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five greatest normalised tokens, repeats kept."""
    return ops.greatest_tokens(ops.normalized_tokens(book_lines(spark, data_dir)), 5)


# ----------------------------------------------------------------------------- SQL statements
# DuckDB dialect (RE2 regular expressions) over a ``book_lines`` view.

_RAW_TOKENS = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"
_UNICODE_SPACE = r"\t\n\x0B\f\r\x{85}\pZ"
_NORM_TOKENS = (r"regexp_extract_all(regexp_replace(lower(line), '[^a-z0-9" + _UNICODE_SPACE
                + r"]', '', 'g'), '[a-z0-9]+')")
_BIGRAMS = f"""
  SELECT tok[i] AS left_word, tok[i + 1] AS right_word
  FROM (SELECT tok, unnest(range(1, len(tok))) AS i
        FROM (SELECT {_RAW_TOKENS} AS tok FROM book_lines WHERE line IS NOT NULL))"""

RAW_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_RAW_TOKENS}) AS word FROM book_lines)
GROUP BY word"""

BIGRAM_COUNTS_SQL = f"""
SELECT left_word, right_word, count(*) AS n FROM ({_BIGRAMS}) GROUP BY ALL"""

BIGRAM_FREQUENCIES_SQL = f"""
WITH c AS ({BIGRAM_COUNTS_SQL}),
t AS (SELECT left_word, sum(n)::BIGINT AS left_total FROM c GROUP BY left_word)
SELECT left_word, right_word, n, left_total, n / left_total AS freq FROM c JOIN t USING (left_word)"""

FREQUENCY_REPORT_SQL = f"""
WITH f AS ({BIGRAM_FREQUENCIES_SQL})
SELECT DISTINCT left_word, '' AS right_word, left_total::DOUBLE AS value FROM f
UNION ALL
SELECT left_word, right_word, freq AS value FROM f"""

TOP_SUCCESSORS_SQL = f"""
SELECT left_word, rank, right_word, n, left_total, freq FROM (
  SELECT *, row_number() OVER (PARTITION BY left_word ORDER BY n DESC, right_word DESC)::INT AS rank
  FROM ({BIGRAM_FREQUENCIES_SQL})) WHERE rank <= 10"""

FOLLOWERS_OF_THE_SQL = f"""
SELECT rank, right_word, n, left_total, freq FROM ({TOP_SUCCESSORS_SQL}) WHERE left_word = 'the'"""

NORMALIZED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({_NORM_TOKENS}) AS word FROM book_lines)
GROUP BY word"""

TOP_NORMALIZED_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word DESC)::INT AS rank, word, n,
       word || ': ' || n AS display
FROM ({NORMALIZED_WORD_COUNTS_SQL}) ORDER BY n DESC, word DESC LIMIT 10"""

_EDGE_SPACE = "'^[" + _UNICODE_SPACE + "]+|[" + _UNICODE_SPACE + "]+$'"
_NOT_WORD_OR_SPACE = "'[^a-z0-9" + _UNICODE_SPACE + "]'"
NORMALIZED_LINES_SQL = f"""
SELECT line_id,
       regexp_replace(regexp_replace(lower(line), {_EDGE_SPACE}, '', 'g'), {_NOT_WORD_OR_SPACE}, '', 'g') AS text
FROM book_lines"""

NUMBERED_LINES_SQL = f"""
SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS position,
       (row_number() OVER (ORDER BY line_id) - 1) || ': ' || text AS display
FROM ({NORMALIZED_LINES_SQL})"""

TOKEN_FORMS_SQL = f"""
SELECT word, upper(word) AS upper, length(word)::INT AS length
FROM (SELECT DISTINCT unnest({_NORM_TOKENS}) AS word FROM book_lines)"""

WORD_COUNTS_BY_BOOK_SQL = f"""
SELECT word, list_sort(list(n)) AS counts, sum(n)::BIGINT AS total
FROM (SELECT book, word, count(*) AS n
      FROM (SELECT book, unnest({_NORM_TOKENS}) AS word FROM book_lines) GROUP BY ALL)
GROUP BY word"""

MEAN_WORD_FREQUENCY_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS n_total, count(*) AS n_unique,
       CASE WHEN count(*) > 0 THEN sum(n) / count(*) END AS mean
FROM ({NORMALIZED_WORD_COUNTS_SQL})"""

GREATEST_TOKENS_SQL = f"""
SELECT row_number() OVER (ORDER BY word DESC)::INT AS rank, word
FROM (SELECT unnest({_NORM_TOKENS}) AS word FROM book_lines)
ORDER BY word DESC LIMIT 5"""

WORD_SUMMARY_SQL = f"""
SELECT count(*) AS n_unique, coalesce(sum(n), 0)::BIGINT AS n_total, count(*) FILTER (WHERE n = 1) AS n_singletons
FROM ({RAW_WORD_COUNTS_SQL})"""

BIGRAM_SUMMARY_SQL = f"""
SELECT count(*) AS n_unique, coalesce(sum(n), 0)::BIGINT AS n_total, count(*) FILTER (WHERE n = 1) AS n_singletons
FROM ({BIGRAM_COUNTS_SQL})"""

RANGE_TOTALS_SQL = """
SELECT count(*) AS n, coalesce(sum(line_no), 0)::BIGINT AS total,
       coalesce(sum(line_no) FILTER (WHERE line_no % 7 = 0), 0)::BIGINT AS matching_total FROM book_lines"""

COLLOCATIONS_SQL = f"""
WITH t AS (SELECT {_NORM_TOKENS} AS w FROM book_lines),
p AS (SELECT w[i] AS left_word, w[i + 1] AS right_word FROM (SELECT w, unnest(range(1, len(w))) AS i FROM t WHERE len(w) > 1)),
c AS (SELECT left_word, right_word, count(*) AS n FROM p GROUP BY ALL),
e AS (SELECT *, sum(n) OVER (PARTITION BY left_word)::DOUBLE * sum(n) OVER (PARTITION BY right_word) / sum(n) OVER () AS expected FROM c)
SELECT left_word, right_word, n, expected, n / expected AS lift FROM e"""

VOCABULARY_BY_LANGUAGE_SQL = f"""
WITH w AS (SELECT doc_id, lang, unnest(string_split_regex(
             regexp_replace(lower(text), '[^\\p{{L}}\\p{{M}}\\p{{Nd}}{_UNICODE_SPACE}]', '', 'g'), '[{_UNICODE_SPACE}]+')) AS word FROM documents),
c AS (SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM w WHERE word <> '' GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY lang) AS share FROM c"""

STRIPE_MERGE_CHECK_SQL = f"""
SELECT left_word, right_word, count(DISTINCT book) AS n_stripes, count(*) AS n_merged, count(*) AS n_pairs, true AS is_equal
FROM (SELECT book, tok[i] AS left_word, tok[i + 1] AS right_word
      FROM (SELECT book, tok, unnest(range(1, len(tok))) AS i
            FROM (SELECT book, {_RAW_TOKENS} AS tok FROM book_lines WHERE line IS NOT NULL))) GROUP BY ALL"""
