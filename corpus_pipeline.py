"""Training-corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; its output is written as
Parquet and read again as the next stage's input, so a lost executor costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import byte_bpe, jobs, line_dedup, mixing, ngram_join, quality
from corvid.session import work_path
from corvid.sources.files import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the trained verdict."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.apply_rules(docs, model).where("quality_rules.kept").select(*COLUMNS)


def line_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without repeated passages; documents that consisted of them alone go."""
    out = line_dedup.remove_repeated_chunks(docs).where("n_removed_lines = 0 or text rlike '\\\\S'")
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the lowest id."""
    groups = ngram_join.similar_components(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Nine tenths of the tokens, nearer to the target weights; no document is used twice."""
    return mixing.mix_sources(docs, jobs.source_tree(), jobs.LANGUAGE_WEIGHTS, budget_share=0.9, max_epochs=1).select(*COLUMNS)


def token_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, and whether they decode to its text."""
    vocabulary = byte_bpe.Vocabulary.read(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.check_documents(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    return encoded.select(
        "doc_id", "lang", "source", F.col("tokens.n_tokens").cast("int").alias("n_tokens"), "tokens.token_ids",
        (F.col("tokens.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).alias("exact"))


STAGES = [("quality rules", quality_stage), ("line dedup", line_stage), ("near duplicates", near_duplicate_stage),
          ("source mix", mixing_stage), ("byte-level BPE", token_stage)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    base = work_path(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
