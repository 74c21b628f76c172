"""Row filters and column renames. None of them shuffles; all filters are simple
comparisons that Catalyst can push into a Parquet scan."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

_ISO_DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns by an old-to-new map; names absent from df are ignored."""
    present = set(df.columns)
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in present})


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keeps rows where every given column is non-NULL (only SQL NULL counts)."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def keep_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keeps rows with lo <= column <= hi; NULL is dropped."""
    return df.filter(F.col(column).between(F.lit(lo), F.lit(hi)))


def parse_cutoff(cutoff: str) -> dt.date:
    """A 'YYYY-MM-DD' date; anything else raises ValueError."""
    m = _ISO_DATE.match(cutoff) if isinstance(cutoff, str) else None
    if not m:
        raise ValueError(f"cutoff date must be YYYY-MM-DD, got {cutoff!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def keep_since(df: DataFrame, cutoff: str | None, time_col: str = "audit_timestamp") -> DataFrame:
    """Keeps rows whose time_col is at or after the cutoff date.

    For a timestamp column the bound is midnight UTC starting the cutoff; for a date
    column it is the date itself. No cutoff keeps every row; a malformed one raises
    before any work is planned.
    """
    if cutoff is None:
        return df
    day = parse_cutoff(cutoff)
    if isinstance(df.schema[time_col].dataType, DateType):
        bound = F.lit(day)
    else:
        bound = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    return df.filter(F.col(time_col) >= bound)
