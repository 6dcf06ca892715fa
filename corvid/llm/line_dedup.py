"""Removal of passages that repeat across documents, by pairs of neighbouring lines.

Every line with text forms a pair with the next line that has text, including the blank lines
between them. Pairs whose hash occurs more than once are compared byte for byte; the copy with
the lowest doc_id (then the earliest) stays, and the lines of the others go. The pairs of a
passage overlap, so a repeated run of two or more lines with text goes from its first line to
its last, whatever stands around it. Each removed line still stands in an earlier place.

A line of LONG_LINE words or more is a paragraph, and is compared on its own as well. All
steps are Spark SQL functions, joins and aggregates.

NULL texts stay NULL, empty ones empty. Rows equal in doc_id and text are treated alike; a
NULL doc_id comes first in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.tables import sent_if_small, stored
from corvid.session import work_path

LONG_LINE = 50


def line_units(lines: Column, long_line: int = LONG_LINE) -> Column:
    """Array of structs ``first, last`` (lines from 1) to compare: pairs and long lines."""
    numbers = F.sequence(F.lit(1), F.size(lines))
    wide = F.filter(numbers, lambda i: _words(F.element_at(lines, i)) >= long_line)
    return F.concat(_pairs(F.filter(numbers, lambda i: F.element_at(lines, i).rlike(r"\S"))),
                    F.transform(wide, lambda i: F.struct(i.alias("first"), i.alias("last"))))


def _pairs(numbers: Column) -> Column:
    """Each number with the next one, as structs ``first, last``."""
    count = F.greatest(F.size(numbers) - 1, F.lit(0))
    return F.arrays_zip(F.slice(numbers, 1, count).alias("first"), F.slice(numbers, 2, count).alias("last"))


def _words(line: Column) -> Column:
    """Words of a line, counted by its single blanks."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def chunk_text(unit: Column) -> Column:
    """Lines ``unit.first`` to ``unit.last`` of the column ``lines``, as they stand in the text."""
    return F.array_join(F.slice("lines", unit["first"], unit["last"] - unit["first"] + 1), "\n")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated passages taken out of ``text``; columns
    ``n_lines`` and ``n_removed_lines`` are added (or replaced)."""
    base = work_path(docs.sparkSession, "line-dedup")
    key = F.xxhash64("doc_id", "text").alias("_key")
    lines = docs.where("text is not null").select("doc_id", key, F.split("text", "\n", -1).alias("lines"))
    hashed = F.transform(line_units(F.col("lines")), lambda u: F.struct(
        u["first"].alias("first"), u["last"].alias("last"), F.xxhash64(chunk_text(u)).alias("hash")))
    units = (lines.select("doc_id", "_key", F.explode(hashed).alias("u"))
             .select(F.struct("doc_id", "_key", "u.first", "u.last").alias("place"), "u.hash"))
    units = stored(units, f"{base}/units")
    kept = units.groupBy("hash").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = stored(units.join(kept, "hash").where(~F.col("place").eqNullSafe(F.col("kept"))), f"{base}/copies")

    # The bytes of copies and of what they repeat, from the few documents that have them.
    spans = copies.select("hash", "place").unionByName(copies.select("hash", F.col("kept").alias("place")).distinct())
    wanted = stored(spans.groupBy(F.col("place._key").alias("_key")).agg(F.collect_set(
        F.struct("hash", "place.first", "place.last")).alias("spans")), f"{base}/spans")
    chunks = stored(lines.join(sent_if_small(wanted, 200), "_key").dropDuplicates(["_key"])
                    .select("_key", F.explode(F.transform("spans", lambda u: F.struct(
                        u["hash"].alias("hash"), u["first"].alias("first"), chunk_text(u).alias("chunk")))).alias("u"))
                    .select("u.hash", "_key", "u.first", "u.chunk"), f"{base}/chunks")
    originals = (copies.select("hash", F.col("kept._key").alias("_key"), F.col("kept.first").alias("first")).distinct()
                 .join(chunks, ["hash", "_key", "first"]).select("hash", F.col("chunk").alias("original")))
    # Of a copy that begins in what it repeats, as in three equal lines, only the rest goes.
    inside = (F.col("place._key") == F.col("kept._key")) & (F.col("place.first") <= F.col("kept.last"))
    start = F.when(inside, F.col("kept.last") + 1).otherwise(F.col("place.first"))
    same = (copies.select("hash", F.col("place._key").alias("_key"), F.col("place.first").alias("first"),
                          start.alias("start"), F.col("place.last").alias("last")).join(chunks, ["hash", "_key", "first"])
            .join(originals, "hash").where("chunk = original"))
    gone = stored(same.select("_key", F.explode(F.sequence("start", "last")).alias("line"))
                  .groupBy("_key").agg(F.collect_set("line").alias("_gone")), f"{base}/gone")

    split = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(1), F.size(split)), F.col("_gone"))
    shorter = F.array_join(F.transform(left, lambda i: F.element_at(split, i)), "\n")
    return (docs.withColumn("_key", key).join(sent_if_small(gone, 100), "_key", "left")
            .withColumns({"n_lines": F.when(F.col("text").isNotNull(), F.size(split)).otherwise(0),
                          "n_removed_lines": F.coalesce(F.size("_gone"), F.lit(0)),
                          "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(shorter)})
            .drop("_key", "_gone"))
