"""Stream jobs over the landed rows, taken in as files that have just landed.

Each run keeps its progress and what it wrote in a folder of its own. A scheduled job would
keep that folder, and so process only what has landed since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotwash.jobs.params import AS_OF_YEAR
from lotwash.session import work_path
from lotwash.sources.files import read_table
from lotwash.streaming import ingest, refresh


def _run_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{work_path(spark, job, data_dir)}/run-{uuid.uuid4().hex[:12]}"


def _landing(data_dir: str) -> str:
    """A pattern that matches the table alone: streams take a single file only by a pattern."""
    return f"{data_dir.rstrip('/')}/listing_row[s].parquet"


def listings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows curated as they land, appended to the curated output."""
    base, schema = _run_folder(spark, "listings_stream_ingest", data_dir), read_table(spark, data_dir, "listing_rows").schema
    ingest.start_curation(spark, _landing(data_dir), schema, f"{base}/curated", f"{base}/checkpoint", AS_OF_YEAR).awaitTermination()
    return ingest.read_curated_output(spark, f"{base}/curated", schema)


def current_listings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of every file's latest delivery, each line once."""
    base, schema = _run_folder(spark, "current_listings_refresh", data_dir), read_table(spark, data_dir, "listing_rows").schema
    refresh.start_refresh(spark, _landing(data_dir), schema, f"{base}/listings", f"{base}/checkpoint", AS_OF_YEAR).awaitTermination()
    return refresh.read_current_listings(spark, f"{base}/listings", schema)


def running_gate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw gate's figures after each delivery, over everything landed up to it."""
    base, schema = _run_folder(spark, "running_gate_totals", data_dir), read_table(spark, data_dir, "listing_rows").schema
    refresh.start_gate_totals(spark, _landing(data_dir), schema, f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    return refresh.read_gate_totals(spark, f"{base}/counts")
