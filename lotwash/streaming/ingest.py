"""Curation and per-file validation over files that keep landing.

Both streams read a folder of Parquet files as they appear. Progress lives in a
checkpoint folder, so a stopped and restarted stream resumes after the last committed
batch: no file is skipped and none is processed into the output twice.

Curation is stateless (each row is curated on its own), so it needs no watermark and
late rows are never dropped; the file sink commits each batch exactly once. File
validation groups lines by file within a batch, which is exact because a file always
lands whole inside one arriving Parquet file; each batch's reports are written to a
folder named by the batch id, so a replayed batch overwrites instead of appending.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotwash.config import DEFAULT_THRESHOLDS, Thresholds
from lotwash.plans.feeds import file_reports
from lotwash.plans.listings import clean, curate, curated_columns
from lotwash.sources.feeds import FeedBatch

log = logging.getLogger(__name__)


def stream_files(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """The rows of Parquet files as they land in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_curation(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str,
                   as_of_year: int, files_per_batch: int | None = None, available_now: bool = True,
                   th: Thresholds = DEFAULT_THRESHOLDS) -> StreamingQuery:
    """Starts curating landed rows as their files appear in `landing`, appending the
    curated rows, partitioned by year, to `output`.

    audit_timestamp is the time of the batch that processed the row. With
    available_now the stream processes what has landed and stops.
    """
    rows = stream_files(spark, landing, schema, files_per_batch)
    curated = curate(clean(rows), as_of_year, run_ts=None, cutoff=None, th=th)
    writer = (curated.select(*curated_columns())
              .writeStream.format("parquet")
              .option("path", output)
              .option("checkpointLocation", checkpoint)
              .partitionBy("year")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_curated_output(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """What the curation stream has committed so far; schema is that of the landed rows."""
    empty = curate(clean(spark.createDataFrame([], schema)), 2000)
    return spark.read.schema(empty.schema).parquet(output).select(*curated_columns())


def start_summaries(rows: DataFrame, output: str, checkpoint: str, summarize: Callable[[DataFrame], DataFrame],
                    available_now: bool = True) -> StreamingQuery:
    """Starts writing what `summarize` makes of every arriving batch to a folder of its own.

    The folder is named by the batch id, so a batch repeated after a stop replaces what its
    first try left.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            summarize(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        log.info("wrote arrival batch %d to %s", batch_id, output)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_file_validation(spark: SparkSession, inbox: str, schema: StructType, reports: str,
                          checkpoint: str, files_per_batch: int | None = None,
                          available_now: bool = True,
                          th: Thresholds = DEFAULT_THRESHOLDS) -> StreamingQuery:
    """Starts validating dropped files as they land in `inbox`, one report row per file
    and check, written under `reports` per batch."""
    return start_summaries(stream_files(spark, inbox, schema, files_per_batch), reports, checkpoint,
                           lambda lines: file_reports(FeedBatch.of(lines), th), available_now)


def read_file_reports(spark: SparkSession, reports: str) -> DataFrame:
    """Every committed per-file report row."""
    return spark.read.parquet(reports).select(
        "file_path", "position", "check_name", "column_name", "observed", "threshold", "status")
