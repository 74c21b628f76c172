"""The corpus operators over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.llm import (byte_pairs, decontaminate, exact_copies, license_scan, near_copies, page_text, pseudo_likelihood,
                         quality, ranked_search, repeated_passages, toxicity)
from lotwash.llm.frames import WORD_GAP

#: The vocabulary file's name in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(id_column: str = "doc_id"):
    """Every fifth document by a checksum of its id; models never learn from its labels."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    found = page_text.main_text(_table(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = near_copies.near_copies(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.round_trip(_table(spark, folder, "documents"), vocabulary_path()).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well a bidirectional model predicts every document's words."""
    return pseudo_likelihood.score_texts(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out()))
    return toxicity.score(docs, model, out_column="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("kept", WORD_GAP, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    return license_scan.find_licences(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document keeps each document's text, letter case of A-Z aside."""
    found = exact_copies.exact_copies(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("owner")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
