"""Corpus jobs over a folder of Parquet tables, with production parameters.

Each takes ``(spark, data_dir)``, runs one operator over the whole table and returns a row for
each document (or query) with counts, scores and digests of the operator's output. The
vocabularies' folder is the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import byte_bpe, collocations, exact_search, licenses, line_dedup, mixing, ngram_join, quality, token_files, toxicity
from corvid.llm import hard_negatives as negatives
from corvid.llm import token_counts as counting
from corvid.session import work_path
from corvid.sources.files import read_table

#: Share of tokens by language; sources of a language count alike.
LANGUAGE_WEIGHTS = {("crawl",): 1.0, ("curated",): 2.0,
                    **{(domain, lang): w for domain in ("crawl", "curated")
                       for lang, w in {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}.items()}}
#: Tokens that a model reads at once.
CONTEXT = 2048
#: The source that holds the web crawl; all others are curated.
CRAWL = "src0"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def source_tree() -> dict:
    """Levels of the mixing tree: domain, language, source."""
    return {"domain": F.when(F.col("source") == CRAWL, "crawl").otherwise("curated"),
            "lang": F.col("lang"), "source": F.col("source")}


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return line_dedup.remove_repeated_chunks(documents(spark, data_dir).select("doc_id", "text"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to, as digests."""
    vocabulary = byte_bpe.Vocabulary.read(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = documents(spark, data_dir).select("doc_id", "text")
    return byte_bpe.check_documents(docs, vocabulary, with_ids=False).select("doc_id", "tokens.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, the fixed rules and the trained verdict."""
    docs = documents(spark, data_dir)
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.apply_rules(docs.select("doc_id", "text"), model).select("doc_id", "quality_rules.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, over components in 64ths."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")).cast("double"))
    finite = exact_search.usable(F.col("embedding"))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return exact_search.top_k(vectors, F.col("id") % 20 == 0, 20)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(documents(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector and its 5 best fellows of the same label, the 10 best vectors of
    other labels with 30 to 90 percent of the fellow's score. Every seventh vector carries the next
    label, as noise that the training has to stand; components are in 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").where(exact_search.usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("vector"))
    return negatives.mine_hard_negatives(vectors, F.col("id") % 100 == 0)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    path = work_path(spark, "token-files")
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    token_files.write_token_files(documents(spark, data_dir), definition, path)
    return token_files.read_token_files(spark, path)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context of 2,048."""
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    return counting.count_tokens(documents(spark, data_dir), definition).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for a token budget as large as the corpus, scarce sources up to four times."""
    mixed = mixing.mix_sources(documents(spark, data_dir), source_tree(), LANGUAGE_WEIGHTS, budget_share=1.0, max_epochs=4)
    return mixed.select("doc_id", "lang", "source", "mix_tokens", "mix_epoch")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the ids, by crc32, is held out from training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model, "score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word sequences."""
    return ngram_join.similar_components(documents(spark, data_dir))
