"""Listings and gate figures that stay current as deliveries land.

A delivery is a source file as it landed at one instant; files are delivered again. Each
arriving batch adds only what it holds to a folder of its own: the curated rows of its
deliveries, or their counts. What is current follows from these folders at reading time, so
neither the order of arrival nor the cut into batches matters, and nothing earlier is read
or written again when more lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotwash.config import DEFAULT_THRESHOLDS, Thresholds
from lotwash.plans.deliveries import delivery_counts, running_outcomes
from lotwash.plans.listings import clean, curate, curated_columns
from lotwash.streaming.ingest import start_summaries, stream_files


def delivered_listings(landed: DataFrame, as_of_year: int, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The curated rows of every delivery, each line once, and one row without a year per
    delivery, which stands for it even if curation drops all its lines."""
    lines = curate(clean(landed), as_of_year, run_ts=None, cutoff=None, th=th).select(*curated_columns())
    deliveries = landed.select("source_file", "landed_at").distinct()
    return lines.dropDuplicates(["source_file", "landed_at", "line_no"]).unionByName(deliveries, allowMissingColumns=True)


def start_refresh(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str, as_of_year: int,
                  files_per_batch: int | None = None, available_now: bool = True,
                  th: Thresholds = DEFAULT_THRESHOLDS) -> StreamingQuery:
    """Starts curating deliveries of landed rows as they appear in `landing`.

    audit_timestamp is the time of the batch that processed the row.
    """
    return start_summaries(stream_files(spark, landing, schema, files_per_batch), output, checkpoint,
                           lambda batch: delivered_listings(batch, as_of_year, th), available_now)


def read_current_listings(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The curated rows of each file's latest delivery; schema is that of the landed rows.

    Only files delivered more than once have rows to leave out, so only their superseded
    deliveries take part in the join.
    """
    shape = delivered_listings(spark.createDataFrame([], schema), 2000).schema
    rows = spark.read.schema(shape).parquet(output).select(*shape.names)
    deliveries = rows.where("year IS NULL").select("source_file", "landed_at").distinct()
    latest = deliveries.groupBy("source_file").agg(F.max("landed_at").alias("latest"), F.count("*").alias("deliveries")).where("deliveries > 1")
    superseded = deliveries.join(latest, "source_file").where("landed_at < latest").select("source_file", "landed_at")
    return (rows.where("year IS NOT NULL").join(superseded, ["source_file", "landed_at"], "left_anti")
            .dropDuplicates(["source_file", "line_no"]).select(*shape.names))


def start_gate_totals(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts counting deliveries for the raw gate as their rows appear in `landing`."""
    return start_summaries(stream_files(spark, landing, schema, files_per_batch), output, checkpoint, delivery_counts, available_now)


def read_gate_totals(spark: SparkSession, output: str, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The raw gate's figures after each delivery, over all rows landed up to it."""
    return running_outcomes(spark.read.parquet(output).drop("batch_id"), th)
