"""Reading inputs and publishing results as files.

Result folders are unquoted, header-less, tab-separated text: the CSV writer would
quote empty strings and embedded quotes, so rows are rendered with ``concat_ws`` and
written with the text writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Scan a text file or folder into one ``line`` per row.

    ``partitions`` spreads few large splits over more tasks before row expansion.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.repartition(partitions) if partitions else df


def number_file_lines(spark: SparkSession, path: str, stage: str) -> DataFrame:
    """``file, line_no, line`` for the text files in the folder ``path``: the file's name and the
    0-based position of the line in it. Lines end at a line feed, a carriage return or both.

    Large files are read by several tasks. Each block's lines are written to ``stage`` with their order
    in the task; the number of lines in a file's earlier blocks then gives their position, so no
    text is sorted or sent to other tasks.
    """
    source = F.col("_metadata")
    (spark.read.option("recursiveFileLookup", True).text(path).select(
        source["file_path"].alias("path"), source["file_name"].alias("file"), source["file_block_start"].alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.mode("errorifexists").parquet(stage))
    lines = spark.read.parquet(stage)
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(blocks, ["path", "block"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def write_results(df: DataFrame, path: str, key_cols: Sequence[str], value_cols: Sequence[str],
                  num_files: int | None = None, sort_cols: Sequence[str] | None = None) -> None:
    """Replace ``path`` with tab-separated lines ``key... TAB value...``.

    Rows are hash-partitioned on the first key, so every row of one first key lands in
    the same file, and each file is sorted by ``sort_cols`` (default: the keys). Without
    ``num_files`` the file count follows the data size (adaptive coalescing). Any failure
    raises, so a failed run never looks like a success.
    """
    sort_cols = list(sort_cols or key_cols)
    fields = [F.col(c).cast("string") for c in [*key_cols, *value_cols]]
    if num_files:
        parts = df.repartition(num_files, key_cols[0])
    else:
        parts = df.repartition(key_cols[0])
    (parts.sortWithinPartitions(*sort_cols)
          .select(F.concat_ws("\t", *fields).alias("value"))
          .write.mode("overwrite").text(path))


def _fields(spark: SparkSession, path: str, width: int, what: str) -> Column:
    """Split each published line into fields; a line of another width fails the job."""
    fields = F.split(F.col("value"), "\t", -1)
    return F.when(F.size(fields) == width, fields).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: expected {width} tab-separated fields in line: "),
                               F.col("value"))))


def read_counts(spark: SparkSession, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Reload a published count folder (keys, then ``n``).

    Files whose names start with ``_`` (and ``.``) are skipped by the reader; any line
    whose field count differs from ``len(key_cols) + 1`` makes the job fail.
    """
    width = len(key_cols) + 1
    raw = spark.read.text(path).select(_fields(spark, path, width, "count file").alias("f"))
    return raw.select(*[F.col("f")[i].alias(c) for i, c in enumerate(key_cols)],
                      F.col("f")[width - 1].cast("bigint").alias("n"))


def read_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """Reload a published frequency folder as ``left_word, right_word, value``.

    A line with an empty right field is a total row; other widths than three fields
    make the job fail.
    """
    raw = spark.read.text(path).select(_fields(spark, path, 3, "frequency file").alias("f"))
    return raw.select(F.col("f")[0].alias("left_word"), F.col("f")[1].alias("right_word"),
                      F.col("f")[2].cast("double").alias("value"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   header: bool = True) -> DataFrame:
    """Read delimited files with a declared schema: one pass, no inference job.

    Empty fields become NULL. Sub-folders are read recursively without treating their
    names as partition columns.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header)
            .option("recursiveFileLookup", True)
            .csv(path))


def read_delimited_inferred(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read delimited files with a header line, inferring column types (an extra pass)."""
    return (spark.read.option("sep", sep).option("header", True)
            .option("inferSchema", True)
            .option("recursiveFileLookup", True)
            .csv(path))


# A decimal number: integer, fraction or exponent form, optional sign.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_points(lines: DataFrame, id_col: str = "line_no", line_col: str = "line",
                 dim: int | None = None) -> DataFrame:
    """Point lines -> ``id bigint, vec array<double>``.

    Tokens are runs of non-white-space; leading and trailing white space is ignored.
    Lines without tokens give no point; lines with a non-numeric token or a token
    count other than the file's dimension are rejected. Without ``dim`` the dimension
    is the most common token count (one small aggregate).
    """
    tokens = lines.select(F.col(id_col).cast("bigint").alias("id"),
                          F.regexp_extract_all(F.col(line_col), F.lit(r"[^ \t\n\x0B\f\r]+"), 0)
                          .alias("tokens"))
    tokens = tokens.where(F.size("tokens") > 0)
    if dim is None:
        row = (tokens.groupBy(F.size("tokens").alias("d")).count()
               .orderBy(F.desc("count"), "d").first())
        dim = int(row["d"]) if row else 0
    numeric = F.forall("tokens", lambda t: t.rlike(DECIMAL_NUMBER_PATTERN))
    return (tokens.where((F.size("tokens") == dim) & numeric)
            .select("id", F.transform("tokens", lambda t: t.cast("double")).alias("vec")))


def read_points(spark: SparkSession, path: str, dim: int | None = None) -> DataFrame:
    """Read a whitespace-separated point file; a point's id is its 0-based line number."""
    from corvid.operators.text import number_rows

    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"))
    numbered = number_rows(lines, ["_file", "_block", "_order"], "line_no")
    return parse_points(numbered, "line_no", "line", dim)
