"""Tables published as whole versions: readers always find the last complete one.

A version's rows are written to a fresh folder under `data/`. Only once they are all there
is one row appended to the table's log, which names the folder; that is the switch. A run
that stops earlier leaves a folder that the log never mentions, and so no reader sees.
Earlier versions stay readable; what to remove, and when, is left to the lake's retention.

One run at a time may publish to a table; any number may read it.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwash.sources.sinks import spread_by

log = logging.getLogger(__name__)

#: entry numbers the switches, so a return to an earlier version is a switch like any other.
LOG_SCHEMA = "entry bigint, version bigint, folder string, rows bigint, published_at timestamp, columns string"


class NoSuchVersion(LookupError):
    """Raised when a table, or the version asked for, was never published."""


def history(spark: SparkSession, table: str) -> DataFrame:
    """Every switch of the table: entry, version, folder, rows, published_at and columns."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _last_switch(spark: SparkSession, table: str, version: int | None = None) -> Row:
    switches = history(spark, table)
    if version is not None:
        switches = switches.where(F.col("version") == version)
    last = switches.agg(F.max_by(F.struct(*switches.columns), "entry").alias("last")).first()["last"]
    if last is None:
        raise NoSuchVersion(table if version is None else f"{table}, version {version}")
    return last


def _switch(spark: SparkSession, table: str, folder: str, rows: int, columns: str, version: int | None = None) -> int:
    """Appends to the log; without a version, the switch is to a new one."""
    last = history(spark, table).agg(F.max("entry").alias("entry"), F.max("version").alias("version")).first()
    version = version or (last["version"] or 0) + 1
    row = ((last["entry"] or 0) + 1, version, folder, rows, dt.datetime.now(dt.timezone.utc), columns)
    # One row is one file, which Spark moves to its place in one step.
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/log")
    return version


def publish(df: DataFrame, table: str, by: str | None = "year") -> int:
    """Makes df the table's next version, as Parquet partitioned by `by`; returns its number."""
    spark = df.sparkSession
    folder = f"data/{uuid.uuid4().hex}"
    counted = Observation("published")
    writer = (spread_by(df, by) if by else df).observe(counted, F.count(F.lit(1)).alias("rows")).write
    (writer.partitionBy(by) if by else writer).parquet(f"{table}/{folder}")
    rows = int((counted.get or {}).get("rows", 0))
    version = _switch(spark, table, folder, rows, df.schema.json())
    log.info("published version %d of %s: %d rows", version, table, rows)
    return version


def read(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The table's current rows, or those of an earlier version, plus the number `version`."""
    found = _last_switch(spark, table, version)
    schema = StructType.fromJson(json.loads(found["columns"]))
    rows = spark.read.schema(schema).parquet(f"{table}/{found['folder']}")
    return rows.select(*schema.names, F.lit(found["version"]).cast("bigint").alias("version"))


def restore(spark: SparkSession, table: str, version: int) -> None:
    """Makes an earlier version the current one again; later versions stay readable."""
    found = _last_switch(spark, table, version)
    _switch(spark, table, found["folder"], found["rows"], found["columns"], version)
    log.info("%s is back at version %d", table, version)
