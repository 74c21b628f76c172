"""Per-file jobs over dropped CSV files and landed deliveries.

Every file is judged on its own: one aggregation grouped by file (partial aggregation
on the map side, so a file holding a third of all lines costs one partial row per task)
joined to the small per-file header table. Failing files are set aside, the rest load.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.config import (
    CRITICAL_CELLS,
    CRITICAL_HEADERS,
    DEFAULT_THRESHOLDS,
    HEADER_TO_TYPED,
    RAW_HEADERS,
    Thresholds,
)
from lotwash.functions.parsing import has_four_digits, is_missing
from lotwash.operators import quality as q
from lotwash.operators.joins import bounded_broadcast
from lotwash.plans.deliveries import MISSING_SHARES, with_verdict
from lotwash.plans.listings import curate, curated_columns, type_columns
from lotwash.sources.feeds import SLOTS, FeedBatch
from lotwash.sources.sinks import read_partitioned, write_partitioned

log = logging.getLogger(__name__)

FEED_KEYS = ("file_path", "line_no", "landed_at")


def _missing_col(header: str) -> str:
    return "missing_" + HEADER_TO_TYPED[header]


def file_reports(batch: FeedBatch, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """(file_path, position, check_name, column_name, observed, threshold, status): the
    sixteen raw checks of each file, from its own header and records."""
    values = batch.named_values()
    year = HEADER_TO_TYPED[RAW_HEADERS[2]]
    stats = values.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(HEADER_TO_TYPED[h])).alias(_missing_col(h)) for h in CRITICAL_HEADERS],
        F.count_if(has_four_digits(year)).alias("coverage"),
    )
    files = batch.files.join(stats, "file_path", "left")
    present = {h: (F.col(SLOTS[h]) > 0).cast("double") for h in RAW_HEADERS}
    zero = F.lit(0).cast("bigint")
    missing = {h: F.coalesce(F.col(_missing_col(h)), zero) for h in CRITICAL_HEADERS}
    checks = q.raw_gate_checks(present, F.col("repeated"), F.coalesce(F.col("rows"), zero), missing,
                               F.coalesce(F.col("coverage"), zero), th)
    return q.report(files, checks, keep=("file_path",))


def failing_files(batch: FeedBatch, reports: DataFrame) -> DataFrame:
    """(file_path, landed_at, failed_checks): files with at least one failing check, when
    they last landed, and what failed in order of position."""
    check = F.struct("position", "check_name", "column_name", "observed", "threshold")
    failed = (reports.filter(F.col("status") == "fail")
              .groupBy("file_path").agg(F.array_sort(F.collect_list(check)).alias("failed_checks")))
    landed = batch.lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    return failed.join(landed, "file_path").select("file_path", "landed_at", "failed_checks")


def typed_records(batch: FeedBatch) -> DataFrame:
    """Each record's standard fields by header name, typed as landed rows are."""
    return type_columns(batch.named_values())


def gated_load(batch: FeedBatch, curated_path: str, rejects_path: str, as_of_year: int,
               run_ts: dt.datetime | None = None, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Gates every file on its own, records the failing ones with their failed checks
    at rejects_path, curates the records of passing files and writes them by year to
    curated_path. Returns the written rows."""
    reports = file_reports(batch, th)
    rejected = failing_files(batch, reports)
    rejected.write.mode("overwrite").parquet(rejects_path)
    spark = batch.lines.sparkSession
    rejected = spark.read.schema(rejected.schema).parquet(rejects_path)
    n_rejected = rejected.count()
    if n_rejected:
        log.warning("%d files failed their gate and are not loaded; see %s", n_rejected, rejects_path)
    side = bounded_broadcast(rejected.select("file_path"), n_rejected, batch.broadcast_rows)
    passing = typed_records(batch).join(side, "file_path", "left_anti")
    curated = curate(passing, as_of_year, run_ts, None, th)
    cols = [c for c in curated_columns(FEED_KEYS) if c in curated.columns]
    write_partitioned(curated.select(*cols), curated_path, by="year")
    return read_partitioned(spark, curated_path, cols, schema=curated.select(*cols).schema)


def delivery_outcomes(landed: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per delivery (source_file, landed_at): rows, critical missing shares, year
    coverage and whether the raw gate would pass it alone."""
    stats = landed.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(c)).alias("m_" + c) for c in CRITICAL_CELLS],
        F.count_if(has_four_digits("year_cell")).alias("cov"),
    )
    shares = [q.share(F.col("m_" + c), F.col("rows")).alias(n) for c, n in zip(CRITICAL_CELLS, MISSING_SHARES)]
    return with_verdict(stats.select("source_file", "landed_at", "rows", *shares,
                                     q.share(F.col("cov"), F.col("rows")).alias("year_coverage")), th)
