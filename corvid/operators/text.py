"""Word, bigram and successor statistics over text lines.

Every count is a ``groupBy`` with partial (map-side) aggregation, so a hot word such
as 'the' is pre-aggregated inside each task before the shuffle. Per-left-word totals
are aggregated separately and joined back instead of being computed by a window over
the pair table: the join's hot key can be split by adaptive skew handling, a window
partition cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import cut_lineage

from corvid.functions.text import adjacent_pairs, normalized_words, script_words, split_words


# ----------------------------------------------------------------------------- tokens

def raw_tokens(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw token (``word``); NULL, empty and blank lines give none."""
    return lines.select(*keep, F.explode(split_words(line_col)).alias("word"))


def normalized_tokens(lines: DataFrame, line_col: str = "line",
                      keep: Sequence[str] = ()) -> DataFrame:
    """One row per normalised token (``word`` matching [a-z0-9]+)."""
    return lines.select(*keep, F.explode(normalized_words(line_col)).alias("word"))


def bigrams(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per adjacent raw-token pair within a line: ``left_word, right_word``."""
    # Tokens are projected once; the pair expression then slices that array twice.
    tokens = lines.select(*keep, split_words(line_col).alias("_tokens"))
    pairs = tokens.select(*keep, F.explode(adjacent_pairs(F.col("_tokens"))).alias("p"))
    return pairs.select(*keep, "p.left_word", "p.right_word")


# ----------------------------------------------------------------------------- counts

def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``word, n`` (optionally per ``by`` columns) from a token table."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Raw-token counts: ``word, n``."""
    return count_words(raw_tokens(lines, line_col))


def word_count_normalized(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Normalised-token counts: ``word, n``."""
    return count_words(normalized_tokens(lines, line_col))


def bigram_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``left_word, right_word, n`` in the pairs form."""
    return (bigrams(lines, line_col).groupBy("left_word", "right_word")
            .agg(F.count(F.lit(1)).alias("n")))


def word_summary(counts: DataFrame) -> DataFrame:
    """``n_unique, n_total, n_singletons`` over a count table (words or bigrams)."""
    return counts.agg(F.count(F.lit(1)).alias("n_unique"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
                      F.count_if(F.col("n") == 1).alias("n_singletons"))


def mean_word_frequency(counts: DataFrame) -> DataFrame:
    """``n_total, n_unique, mean`` (tokens per distinct word; NULL with no tokens)."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
                      F.count(F.lit(1)).alias("n_unique")).select(
        "n_total", "n_unique",
        F.try_divide(F.col("n_total").cast("double"), F.col("n_unique")).alias("mean"))


def group_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, values, total``: each key's values as an ascending array and their sum."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias("values"),
                               F.sum(value).alias("total"))


def word_counts_by_book(lines: DataFrame, book_col: str = "book",
                        line_col: str = "line") -> DataFrame:
    """Per normalised word: ascending per-book counts and their total.

    Counting per (book, word) first keeps each array at most one element per book.
    """
    per_book = count_words(normalized_tokens(lines, line_col, keep=[book_col]), by=[book_col])
    grouped = group_values(per_book, "word", "n")
    return grouped.select("word", F.col("values").alias("counts"),
                          F.col("total").cast("bigint").alias("total"))


def token_forms(tokens: DataFrame) -> DataFrame:
    """Per distinct word: its upper-case form and its length in characters."""
    words = tokens.select("word").distinct()
    return words.select("word", F.upper("word").alias("upper"),
                        F.length("word").alias("length"))


# ----------------------------------------------------------------------------- bigram tables

def left_totals(counts: DataFrame) -> DataFrame:
    """``left_word, left_total``: bigrams starting with each word (not its token count)."""
    return counts.groupBy("left_word").agg(F.sum("n").cast("bigint").alias("left_total"))


def bigram_frequency(counts: DataFrame) -> DataFrame:
    """``left_word, right_word, n, left_total, freq`` with freq = n / left_total."""
    joined = counts.join(left_totals(counts), "left_word")
    return joined.select("left_word", "right_word", "n", "left_total",
                         (F.col("n") / F.col("left_total")).alias("freq"))


def bigram_stripes(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One map per left word (and ``by`` group): right word -> count, keys sorted."""
    entries = F.array_sort(F.collect_list(F.struct("right_word", "n")))
    return counts.groupBy(*by, "left_word").agg(F.map_from_entries(entries).alias("stripe"))


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Add stripes key by key and flatten: ``left_word, right_word, n``."""
    flat = stripes.select("left_word", F.explode("stripe").alias("right_word", "n"))
    return flat.groupBy("left_word", "right_word").agg(F.sum("n").cast("bigint").alias("n"))


def successor_distributions(counts: DataFrame) -> DataFrame:
    """``left_word, left_total, stripe`` with stripe = right word -> n / left_total."""
    entries = F.array_sort(F.collect_list(F.struct("right_word", "n")))
    grouped = counts.groupBy("left_word").agg(F.sum("n").cast("bigint").alias("left_total"),
                                              F.map_from_entries(entries).alias("counts"))
    return grouped.select("left_word", "left_total",
                          F.transform_values("counts", lambda _, v: v / F.col("left_total"))
                          .alias("stripe"))


def frequency_report(freq: DataFrame) -> DataFrame:
    """Published layout ``left_word, right_word, value``: a total row with an empty right
    word per left word, then one probability row per bigram."""
    totals = freq.select("left_word", "left_total").distinct().select(
        "left_word", F.lit("").alias("right_word"), F.col("left_total").cast("double").alias("value"))
    probs = freq.select("left_word", "right_word", F.col("freq").alias("value"))
    return totals.unionByName(probs)


def frequency_report_from_stripes(dist: DataFrame) -> DataFrame:
    """The published frequency layout built from successor maps."""
    totals = dist.select("left_word", F.lit("").alias("right_word"),
                         F.col("left_total").cast("double").alias("value"))
    probs = dist.select("left_word", F.explode("stripe").alias("right_word", "value"))
    return totals.unionByName(probs)


# ----------------------------------------------------------------------------- top-k

def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with ``rank`` 1..k.

    The limit is planned as a per-task top-k (TakeOrderedAndProject); only those k rows
    are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, word, n``: most frequent words, ties by word descending."""
    return _ranked(counts, [F.desc("n"), F.desc("word")], k).select("rank", "word", "n")


def top_bigrams(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, left_word, right_word, n``; ties by (left, right) descending."""
    order = [F.desc("n"), F.desc("left_word"), F.desc("right_word")]
    return _ranked(counts, order, k).select("rank", "left_word", "right_word", "n")


def top_successors(freq: DataFrame, k: int = 10, word: str | None = None) -> DataFrame:
    """For every left word (or just ``word``): its k likeliest successors.

    ``row_number() <= k`` per left word is planned with a partial per-task group limit
    before the shuffle, which caps what a hot left word sends over the network.
    """
    if word is not None:
        freq = freq.where(F.col("left_word") == word)
    w = Window.partitionBy("left_word").orderBy(F.desc("n"), F.desc("right_word"))
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("left_word", "rank", "right_word", "n", "left_total", "freq")


def followers(lines: DataFrame, word: str = "the", k: int = 10,
              line_col: str = "line") -> DataFrame:
    """``rank, right_word, n, left_total, freq``: the k most frequent successors of
    ``word``. The filter on the left word sits right after pair expansion, so only
    that word's pairs are aggregated."""
    pairs = bigrams(lines, line_col).where(F.col("left_word") == word)
    counts = pairs.groupBy("right_word").agg(F.count(F.lit(1)).alias("n"))
    top = _ranked(counts, [F.desc("n"), F.desc("right_word")], k)
    # One scalar in the same plan: the number of pairs starting with ``word``.
    total = counts.agg(F.sum("n")).scalar()
    return top.select("rank", "right_word", "n", total.alias("left_total"),
                      (F.col("n") / total).alias("freq"))


def greatest_tokens(tokens: DataFrame, k: int = 5) -> DataFrame:
    """``rank, word``: the k greatest tokens in binary order, repeats kept."""
    return _ranked(tokens.select("word"), [F.desc("word")], k).select("rank", "word")


# ----------------------------------------------------------------------------- line numbers

def number_rows(df: DataFrame, order_cols: Sequence[str], out_col: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Gap-free 0-based row numbers in ``order_cols`` order, without a global window.

    The rows are range-partitioned and sorted, then checkpointed so partition
    boundaries stay fixed. A row's number is its partition's offset (a running sum of
    per-partition counts: one tiny row per partition, so its broadcast is bounded by
    the partition count) plus its index inside the partition, read from
    ``monotonically_increasing_id``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols))
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(
            F.spark_partition_id().cast("bigint"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_size")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out_col, F.col("_offset") + F.col("_local")).drop(
        "_pid", "_local", "_offset")


# ----------------------------------------------------------------------------- associations and checks

def normalized_bigrams(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per pair of neighbouring normalised tokens of a line: ``left_word, right_word``."""
    tokens = lines.select(normalized_words(line_col).alias("_tokens"))
    return tokens.select(F.explode(adjacent_pairs(F.col("_tokens"))).alias("p")).select("p.*")


def pair_lift(pairs: DataFrame) -> DataFrame:
    """``left_word, right_word, n, expected, lift`` for each distinct pair: its occurrences, how many there
    would be if words met by chance, and the ratio of both.

    Counts of pairs, of both sides and of all come from one aggregate over grouping sets."""
    left, right = F.col("left_word"), F.col("right_word")
    counted = pairs.groupBy("left_word", "right_word").agg(F.count("*").alias("n"))
    sets = cut_lineage(counted.groupingSets([[left, right], [left], [right], []], left, right).agg(
        F.sum("n").alias("n"), F.grouping_id().alias("set")))
    total = sets.where("set = 3").select("n").first()
    margin = lambda number, word, name: sets.where(f"set = {number}").select(word, F.col("n").alias(name))
    joined = (sets.where("set = 0").drop("set").join(margin(1, "left_word", "n_left"), "left_word")
              .join(margin(2, "right_word", "n_right"), "right_word"))
    expected = F.col("n_left").cast("double") * F.col("n_right") / F.lit(float(total["n"] or 1) if total else 1.0)
    return joined.select("left_word", "right_word", "n", expected.alias("expected"), (F.col("n") / expected).alias("lift"))


def vocabulary_by(docs: DataFrame, group: str, text: str) -> DataFrame:
    """``group, word, n, n_docs, share``: words in any script for each value of ``group`` (NULL is one):
    occurrences, rows of ``docs`` that hold the word, and its share of the group's words.

    A row's words are sorted first, so that each marks its first occurrence and both counts come
    from one aggregate that is summed up before anything is shuffled."""
    words = docs.select(group, F.array_sort(script_words(text)).alias("_words"))
    marked = F.transform("_words", lambda w, i: F.struct(w.alias("word"), (
        (i == 0) | (F.get(F.col("_words"), i - 1) != w)).alias("first")))
    counts = words.select(group, F.explode(marked).alias("w")).groupBy(group, "w.word").agg(
        F.count("*").alias("n"), F.count_if("w.first").alias("n_docs"))
    totals = counts.groupBy(F.col(group).alias("_group")).agg(F.sum("n").alias("_total"))
    return counts.join(totals, F.col(group).eqNullSafe(F.col("_group"))).select(
        group, "word", "n", "n_docs", (F.col("n") / F.col("_total")).alias("share"))


def compare_stripes(stripes: DataFrame, counts: DataFrame) -> DataFrame:
    """``left_word, right_word, n_stripes, n_merged, n_pairs, is_equal`` for every pair found in ``stripes``
    or in ``counts``: 0 where one of them lacks it."""
    flat = stripes.select("left_word", F.explode("stripe").alias("right_word", "n")).groupBy("left_word", "right_word").agg(
        F.count("*").alias("n_stripes"), F.sum("n").alias("n_merged"))
    both = flat.join(counts.withColumnRenamed("n", "n_pairs"), ["left_word", "right_word"], "full_outer")
    known = both.fillna(0, ["n_stripes", "n_merged", "n_pairs"])
    return known.select("left_word", "right_word", "n_stripes", "n_merged", "n_pairs",
                        (F.col("n_merged") == F.col("n_pairs")).alias("is_equal"))
