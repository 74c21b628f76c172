"""Listing jobs: typing landed rows, curating them, the daily load and the skew study.

clean and curate are narrow transformations (no shuffle). The load evaluates its quality
gate in one aggregation before anything is written, writes the curated rows once,
counting them during the write, and publishes the written folder as a table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwash.config import (
    CELL_TO_HEADER,
    CELL_TO_TYPED,
    CRITICAL_TYPED,
    HEADER_TO_TYPED,
    DEFAULT_ANALYTICS,
    DEFAULT_THRESHOLDS,
    AnalyticsSettings,
    Thresholds,
)
from lotwash.functions.derive import first_of_january, lowercase, per_year, run_instant
from lotwash.functions.parsing import parse_count, parse_number, parse_year
from lotwash.operators import analytics as an
from lotwash.operators import quality as q
from lotwash.operators.rows import drop_incomplete, keep_between, keep_since, parse_cutoff, rename_columns
from lotwash.sources.sinks import publish_table, read_partitioned, write_partitioned, write_single_file

log = logging.getLogger(__name__)

LANDED_KEYS = ("source_file", "line_no", "landed_at")

CURATED_EXTRA = ("total_miles_per_year", "audit_timestamp", "listing_date")


def type_columns(df: DataFrame) -> DataFrame:
    """Parses year, price_usd, mileage_km and num_owners in place; text columns untouched."""
    parsers = {"year": parse_year, "price_usd": parse_number, "mileage_km": parse_number,
               "num_owners": parse_count}
    return df.withColumns({c: f(c) for c, f in parsers.items() if c in df.columns})


def clean(df: DataFrame) -> DataFrame:
    """Landed rows to typed listings: renamed cells, four parsed columns, every row kept.

    Takes either the landed-rows cell columns or a CSV read with the feed's own header
    names ('Car Make', 'YEAR ', ...).
    """
    return type_columns(rename_columns(rename_columns(df, CELL_TO_TYPED), HEADER_TO_TYPED))


def evaluate_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """df with the given columns computed once per row, before any later filter.

    Catalyst pushes a filter below the projection that computes its columns and inlines
    their expressions, once per predicate; for parsed columns that repeats every regular
    expression two or three times per row. Emitting the columns from a one-row generator
    keeps filters on them above it, while filters on other columns still reach the scan.
    """
    if not columns:
        return df
    others = [c for c in df.columns if c not in columns]
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(*others, F.inline(F.array(row))).select(*df.columns)


def curate(df: DataFrame, as_of_year: int, run_ts: dt.datetime | None = None,
           cutoff: str | None = None, th: Thresholds = DEFAULT_THRESHOLDS,
           cutoff_column: str = "audit_timestamp", parsed: bool = True) -> DataFrame:
    """Typed listings to curated ones.

    Drops rows missing a critical column, years outside [year_floor, as_of_year] and
    prices outside [price_floor, price_ceiling]; lowercases color; adds
    total_miles_per_year, audit_timestamp and listing_date; then applies the cutoff.
    With parsed false, the columns are stored ones, and their ranges reach the scan.
    """
    if cutoff is not None:
        parse_cutoff(cutoff)
    ranged = ("year", "price_usd")
    present = [c for c in CRITICAL_TYPED if c in df.columns]
    kept = evaluate_once(df, [c for c in present if c in ("year", "price_usd", "mileage_km")] if parsed else [])
    # A range check drops NULL itself, so the ranged columns need no separate NULL check.
    kept = drop_incomplete(kept, [c for c in present if c not in ranged])
    kept = keep_between(kept, "year", th.year_floor, as_of_year)
    kept = keep_between(kept, "price_usd", th.price_floor, th.price_ceiling)
    out = kept.withColumns({
        "color": lowercase("color"),
        "total_miles_per_year": per_year("mileage_km", "year", as_of_year),
        "audit_timestamp": run_instant(run_ts),
        "listing_date": first_of_january("year"),
    })
    return keep_since(out, cutoff, cutoff_column)


def curated_columns(key_columns: tuple[str, ...] = LANDED_KEYS) -> list[str]:
    return list(key_columns) + list(CELL_TO_TYPED.values()) + list(CURATED_EXTRA)


# ---------------------------------------------------------------------------
# The daily load.
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class LoadTargets:
    """Where the load writes: the curated folder and the published table."""

    curated_path: str
    table_name: str
    table_path: str


def resolve_run(as_of_year: int | None, run_ts: dt.datetime | None) -> tuple[int, dt.datetime]:
    """The run's year and instant, read once so every step agrees."""
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc)
    if as_of_year is None:
        as_of_year = run_ts.year
    return as_of_year, run_ts


def publish_curated(spark: SparkSession, targets: LoadTargets, schema: StructType | None = None) -> DataFrame:
    """Publishes the curated folder as a table partitioned by the year of listing_date
    and clustered by car_make, fuel_type; returns the table's curated columns."""
    written = read_partitioned(spark, targets.curated_path, schema=schema)
    cols = [c for c in written.columns]
    publish_table(written, targets.table_name, targets.table_path,
                  partition_by=F.year("listing_date"), partition_name="listing_year",
                  cluster_by=("car_make", "fuel_type"))
    return spark.table(targets.table_name).select(*cols)


def run_etl(spark: SparkSession, landed: DataFrame, targets: LoadTargets, as_of_year: int | None = None,
            run_ts: dt.datetime | None = None, cutoff: str | None = None,
            th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Type, gate, curate, write by year and publish; returns the published rows.

    A failing gate raises GateFailure before anything is written, leaving earlier output
    in place. A rerun replaces the folder and the table.
    """
    as_of_year, run_ts = resolve_run(as_of_year, run_ts)
    if cutoff is not None:
        parse_cutoff(cutoff)
    typed = clean(landed)
    q.enforce(q.typed_gate(typed, as_of_year, th))
    curated = curate(typed, as_of_year, run_ts, cutoff, th)
    cols = [c for c in curated_columns() if c in curated.columns]
    rows = write_partitioned(curated.select(*cols), targets.curated_path, by="year")
    log.info("curated rows written: %d", rows)
    return publish_curated(spark, targets, curated.select(*cols).schema).select(*cols)


# ---------------------------------------------------------------------------
# The skew study.
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class AnalyticsResult:
    summary_path: str
    pair_count: int
    make_year_groups: int


def as_cells(df: DataFrame) -> DataFrame:
    """Rows read from a CSV file with the feed's header names, as landed-row cells."""
    return rename_columns(df, {h: c for c, h in CELL_TO_HEADER.items()})


def draw_keys(landed: DataFrame) -> dict[str, Column]:
    """What keys a landed row's random draws: its landing key, or for rows read straight from
    a CSV file, its cells; and its place in a Parquet file, so that copies of a row draw
    apart. Equal rows from other sources draw alike."""
    names = LANDED_KEYS if all(k in landed.columns for k in LANDED_KEYS) else [c for c in CELL_TO_HEADER if c in landed.columns]
    keys = {"_key_" + k: F.col(k) for k in names}
    place = {"_key_file": F.col("_metadata.file_name"), "_key_row": F.col("_metadata.row_index")}
    try:
        landed.select(*place.values())
    except AnalysisException:
        return keys
    return keys | place


def analytics_base(landed: DataFrame) -> DataFrame:
    """make as stored, parsed price, mileage and year, plus the columns keying draws."""
    return landed.select(
        *[c.alias(n) for n, c in draw_keys(landed).items()],
        F.col("make_cell").alias("car_make"),
        parse_number("price_cell").alias("price_usd"),
        parse_number("mileage_cell").alias("mileage_km"),
        parse_year("year_cell").alias("year"),
    )


def skewed_parts(landed: DataFrame, settings: AnalyticsSettings = DEFAULT_ANALYTICS) -> DataFrame:
    """The n-fold copies with a forced hot make, as weighted parts of the source rows."""
    base = analytics_base(landed)
    keys = [F.col(c) for c in base.columns if c.startswith("_key_")]
    return an.weighted_skew_parts(base, keys, settings.copies,
                                  settings.hot_make, settings.hot_share, settings.seed)


def skewed_make_summary(landed: DataFrame, settings: AnalyticsSettings = DEFAULT_ANALYTICS) -> DataFrame:
    """Per-make summary over n copies of each landed row, each copy turning into the hot
    make with chance p. Equal in distribution to replicating and drawing per copy."""
    return an.summarize_weighted_makes(skewed_parts(landed, settings))


def skewed_make_years(landed: DataFrame, settings: AnalyticsSettings = DEFAULT_ANALYTICS) -> DataFrame:
    """(car_make, year, cnt, avg_price) over the skewed copies, largest group first."""
    keys = ["car_make", "year"]
    moments = an.weighted_moments(skewed_parts(landed, settings), keys)
    return an.sort_by_count(an.finish_moments(moments, keys).select(*keys, F.col("total_listings").alias("cnt"), "avg_price"))


def skewed_pair_count(landed: DataFrame, settings: AnalyticsSettings = DEFAULT_ANALYTICS) -> DataFrame:
    """One row, pairs: the make self-join's size over the skewed copies."""
    parts = skewed_parts(landed, settings)
    return an.weighted_pair_count(parts.groupBy("car_make").agg(F.sum("weight").alias("total_listings")))


def run_analytics(landed: DataFrame, summary_path: str,
                  settings: AnalyticsSettings = DEFAULT_ANALYTICS) -> AnalyticsResult:
    """The skew study: writes the per-make summary as one file and logs the pair count
    and the number of make and year groups among the copies.

    One aggregation of the weighted copies by make and year feeds everything: its
    rows are the make and year groups, and it rolls up exactly into the make summary.
    Only that small table is kept between the two uses.
    """
    landed = as_cells(landed)
    by_make_year = an.weighted_moments(skewed_parts(landed, settings), ["car_make", "year"])
    with an.materialized(by_make_year) as moments:
        summary = an.finish_moments(an.roll_up_moments(moments, ["car_make"]), ["car_make"])
        write_single_file(summary, summary_path)
        groups = moments.count()
    written = landed.sparkSession.read.parquet(summary_path)
    pairs = an.weighted_pair_count(written).first()["pairs"]
    log.info("make self-join pairs over the copies: %s", pairs)
    log.info("make and year groups over the copies: %s", groups)
    return AnalyticsResult(summary_path, int(pairs), int(groups))


def run_daily(spark: SparkSession, landed: DataFrame, targets: LoadTargets, summary_path: str,
              as_of_year: int | None = None, run_ts: dt.datetime | None = None,
              cutoff: str | None = "2020-01-01", th: Thresholds = DEFAULT_THRESHOLDS,
              settings: AnalyticsSettings = DEFAULT_ANALYTICS, repeated_headers: int = 0) -> DataFrame:
    """Raw gate, then the load, then the skew study; a failure stops every later step.

    Returns the published table.
    """
    as_of_year, run_ts = resolve_run(as_of_year, run_ts)
    q.enforce(q.raw_gate(as_cells(landed), th, repeated_headers))
    published = run_etl(spark, landed, targets, as_of_year, run_ts, cutoff, th)
    run_analytics(landed, summary_path, settings)
    return published


def readback_years(spark: SparkSession, path: str, lo: int, hi: int, schema: StructType | None = None) -> DataFrame:
    """Curated rows of years lo..hi from a year-partitioned folder, reading only those
    years' folders."""
    df = read_partitioned(spark, path, by="year", lo=lo, hi=hi, schema=schema)
    cols = [c for c in curated_columns() if c in df.columns]
    return df.select(*cols)
