"""Prepares the documents table for language-model training, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns the documents that it
keeps, with the same columns; the last returns token ids. Every stage's result is written
as Parquet and read again, so a lost executor repeats no more than one stage.

All stages take whole texts, of any length, and an empty table gives an empty result. Columns
beside doc_id, text and n_chars are carried along, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash import session
from lotwash.llm import byte_pairs, decontaminate, jobs, near_copies, repeated_passages, toxicity
from lotwash.llm.frames import unused


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not.

    Null and empty texts get the score of a text without words; repeated rows share their fate.
    """
    score, = unused(docs, "toxicity")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~jobs.held_out())
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model, out_column=score).where(F.col(score) < 0.5).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-copies, that with the smallest id.

    Repeated rows are near-copies of each other, and so are all texts without words, null ones included.
    """
    return near_copies.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat across documents; texts without any stay as they are.

    Null texts become empty ones. Every row stays, if need be with an empty text.
    """
    others = [F.col(name) for name in docs.columns if name != "text"]
    found = repeated_passages.without_repeats(docs.select("text", F.struct(*others).alias("row")))
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("bigint")}
    return found.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark; null and empty texts hold none."""
    leaks = decontaminate.find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.alias("docs").join(leaks.select("id").distinct().alias("leaks"), F.expr("docs.doc_id <=> leaks.id"), "left_anti")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, text): token ids, and the text that they decode to; null texts have none."""
    return byte_pairs.round_trip(docs, jobs.vocabulary_path()).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = session.work_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        made = stage(spark, docs, sf_dir)
        made.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{name}")
    return docs
