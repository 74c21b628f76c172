"""Data-quality checks, evaluated as one aggregation and reported as rows.

A check compares an observed value with a threshold. Every gate first computes all the
counts it needs in a single aggregation (one pass over the data, partial aggregation on
the map side), then reshapes that one row, or one row per group, into report rows
(position, check_name, column_name, observed, threshold, status). Enforcing a report
collects only those few rows to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.config import (
    CELL_TO_HEADER,
    CRITICAL_CELLS,
    CRITICAL_HEADERS,
    CRITICAL_TYPED,
    DEFAULT_THRESHOLDS,
    RAW_HEADERS,
    SOFT_KEY,
    Thresholds,
)
from lotwash.functions.csvtext import repeated_names
from lotwash.functions.parsing import has_four_digits, is_missing

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("position", "check_name", "column_name", "observed", "threshold", "status")

FAIL_ABOVE = "fail_above"
FAIL_BELOW = "fail_below"
WARN_ABOVE = "warn_above"


class GateFailure(ValueError):
    """Raised when a quality gate holds a failing check."""


@dataclass(frozen=True)
class Check:
    """One report row: observed is an expression over the aggregated row."""

    name: str
    column: str | None
    observed: Column
    threshold: float
    rule: str


def _status(observed: Column, threshold: float, rule: str) -> Column:
    thr = F.lit(float(threshold))
    if rule == FAIL_ABOVE:
        return F.when(observed.isNull() | (observed > thr), "fail").otherwise("pass")
    if rule == FAIL_BELOW:
        return F.when(observed.isNull() | (observed < thr), "fail").otherwise("pass")
    if rule == WARN_ABOVE:
        return F.when(observed.isNull() | (observed > thr), "warn").otherwise("pass")
    raise ValueError(f"unknown rule {rule}")


def report(stats: DataFrame, checks: Sequence[Check], keep: Sequence[str] = ()) -> DataFrame:
    """Turns each row of stats into one report row per check, in the given order."""
    structs = []
    for i, chk in enumerate(checks, start=1):
        obs = chk.observed.cast("double")
        structs.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(chk.name).alias("check_name"),
                F.lit(chk.column).cast("string").alias("column_name"),
                obs.alias("observed"),
                F.lit(float(chk.threshold)).alias("threshold"),
                _status(obs, chk.threshold, chk.rule).alias("status"),
            )
        )
    return stats.select(*keep, F.inline(F.array(*structs)))


def without_position(rep: DataFrame) -> DataFrame:
    return rep.drop("position")


def enforce(rep: DataFrame) -> list:
    """Raises GateFailure naming the first failing check in position order.

    Warnings are logged. Returns the collected report rows (one per check).
    """
    rows = sorted(rep.collect(), key=lambda r: r["position"])
    for r in rows:
        if r["status"] == "warn":
            log.warning("%s on %s: observed %s above %s", r["check_name"], r["column_name"],
                        r["observed"], r["threshold"])
    for r in rows:
        if r["status"] == "fail":
            raise GateFailure(
                f"check {r['position']} {r['check_name']} failed"
                + (f" on {r['column_name']!r}" if r["column_name"] is not None else "")
                + f": observed {r['observed']}, threshold {r['threshold']}"
            )
    return rows


def failed_rows(rep: DataFrame) -> DataFrame:
    return rep.filter(F.col("status") == "fail")


# ---------------------------------------------------------------------------
# Raw gate: counts over raw cells standing for the feed's header names.
# ---------------------------------------------------------------------------

def share(count: Column, rows: Column) -> Column:
    """count / rows as double; NULL when there are no rows."""
    return F.try_divide(count.cast("double"), rows.cast("double"))


def raw_cell_stats(df: DataFrame, cells: Mapping[str, str] = CELL_TO_HEADER) -> DataFrame:
    """One aggregation over landed rows: row count, missing counts, year coverage.

    Output columns: rows, missing_<cell> for each critical cell present, coverage.
    """
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for cell in CRITICAL_CELLS:
        if cell in present:
            aggs.append(F.count_if(is_missing(cell)).alias(f"missing_{cell}"))
    year_cell = CRITICAL_CELLS[2]
    cov = has_four_digits(year_cell) if year_cell in present else F.lit(False)
    aggs.append(F.count_if(cov).alias("coverage"))
    return df.agg(*aggs)


def raw_gate_checks(
    present: Mapping[str, Column],
    repeated: Column,
    rows: Column,
    missing: Mapping[str, Column],
    coverage: Column,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> list[Check]:
    """The sixteen raw checks in order.

    present maps each required header name to a 0/1 expression, missing maps each
    critical header name to a count of missing values, all over the stats row.
    """
    checks = [Check("check_min_rows", None, rows, th.min_rows, FAIL_BELOW)]
    for name in RAW_HEADERS:
        checks.append(Check("check_required_columns", name, present[name], 1, FAIL_BELOW))
    checks.append(Check("check_duplicate_headers", None, repeated, 0, FAIL_ABOVE))
    for name in CRITICAL_HEADERS:
        checks.append(Check("check_missing_rate", name, share(missing[name], rows),
                            th.max_missing_share, FAIL_ABOVE))
    checks.append(Check("check_pattern_coverage", RAW_HEADERS[2], share(coverage, rows),
                        th.min_year_coverage, FAIL_BELOW))
    return checks


def raw_gate(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS, repeated_headers: int = 0) -> DataFrame:
    """Raw gate over landed rows whose cell columns stand for the standard headers.

    A header counts as present when its cell column exists. An absent critical cell
    column counts as missing in every row. repeated_headers is the number of repeated names
    in the literal headers of the files, which a CSV reader renames and so hides.
    """
    stats = raw_cell_stats(df)
    cols = set(stats.columns)
    names = [h for c, h in CELL_TO_HEADER.items() if c in df.columns]
    present = {h: F.lit(1.0 if h in names else 0.0) for h in RAW_HEADERS}
    missing = {}
    for cell, header in zip(CRITICAL_CELLS, CRITICAL_HEADERS):
        missing[header] = F.col(f"missing_{cell}") if f"missing_{cell}" in cols else F.col("rows")
    name_arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    repeated = F.greatest(repeated_names(name_arr), F.lit(repeated_headers))
    checks = raw_gate_checks(present, repeated, F.col("rows"), missing,
                             F.col("coverage"), th)
    return report(stats, checks)


# ---------------------------------------------------------------------------
# Typed gate: counts over typed listing columns.
# ---------------------------------------------------------------------------

def typed_counts(df: DataFrame, as_of_year: int, th: Thresholds = DEFAULT_THRESHOLDS,
                 with_distinct_keys: bool = False, exact_keys: bool = True) -> DataFrame:
    """One aggregation: total_rows, null_<col>, bad_years, negative_prices
    (and distinct_keys when asked). Absent columns give NULL counts.

    Exact distinct keys shuffle each task's distinct keys once, after map-side
    deduplication, and keep the whole aggregation in generated code. With exact_keys
    off they are estimated (HyperLogLog++, about 1% error) with no shuffle, but that
    aggregate runs outside generated code and takes the other counts with it.
    """
    present = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in CRITICAL_TYPED:
        aggs.append((F.count_if(F.col(c).isNull()) if c in present
                     else F.lit(None).cast("bigint")).alias(f"null_{c}"))
    if "year" in present:
        y = F.col("year")
        aggs.append(F.count_if(y.isNotNull() & ~y.between(th.year_floor, as_of_year)).alias("bad_years"))
    else:
        aggs.append(F.lit(None).cast("bigint").alias("bad_years"))
    if "price_usd" in present:
        aggs.append(F.count_if(F.col("price_usd") < 0).alias("negative_prices"))
    else:
        aggs.append(F.lit(None).cast("bigint").alias("negative_prices"))
    if with_distinct_keys:
        if all(k in present for k in SOFT_KEY):
            key = F.struct(*[F.col(k) for k in SOFT_KEY])
            distinct = F.count_distinct(key) if exact_keys else F.approx_count_distinct(key, 0.01)
            aggs.append(distinct.alias("distinct_keys"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias("distinct_keys"))
    return df.agg(*aggs)


def min_rows_check(rows: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Check:
    return Check("check_min_rows", None, rows, th.min_rows, FAIL_BELOW)


def null_rate_checks(present: set[str], th: Thresholds = DEFAULT_THRESHOLDS) -> list[Check]:
    out = []
    for c in CRITICAL_TYPED:
        obs = share(F.col(f"null_{c}"), F.col("total_rows")) if c in present else F.lit(None)
        out.append(Check("check_null_rate", c, obs, th.max_null_share, FAIL_ABOVE))
    return out


def range_rate_check(th: Thresholds = DEFAULT_THRESHOLDS) -> Check:
    return Check("check_range_rate", "year", share(F.col("bad_years"), F.col("total_rows")),
                 th.max_bad_year_share, FAIL_ABOVE)


def non_negative_check() -> Check:
    return Check("check_non_negative", "price_usd", F.col("negative_prices"), 0, FAIL_ABOVE)


def duplicate_keys_check() -> Check:
    return Check("check_duplicate_keys", None, F.col("total_rows") - F.col("distinct_keys"), 0,
                 WARN_ABOVE)


def typed_gate(df: DataFrame, as_of_year: int, th: Thresholds = DEFAULT_THRESHOLDS,
               exact_keys: bool = True) -> DataFrame:
    """Fourteen checks on typed listings: rows, required columns, NULL rates, year range,
    negative prices and duplicate soft keys, from a single aggregation.

    The duplicate-key check only ever warns, so estimating it (exact_keys off) leaves
    every pass or fail unchanged; see typed_counts for the cost of either way.
    """
    present = set(df.columns)
    stats = typed_counts(df, as_of_year, th, with_distinct_keys=True, exact_keys=exact_keys)
    checks = [min_rows_check(F.col("total_rows"), th)]
    for c in CRITICAL_TYPED:
        checks.append(Check("check_required_columns", c, F.lit(1.0 if c in present else 0.0), 1,
                            FAIL_BELOW))
    checks += null_rate_checks(present, th)
    checks += [range_rate_check(th), non_negative_check(), duplicate_keys_check()]
    return report(stats, checks)


def gate(df: DataFrame, rep: DataFrame) -> DataFrame:
    """Enforces rep and returns df unchanged when no check fails."""
    enforce(rep)
    return df
