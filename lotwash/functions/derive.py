"""Row-level derived columns of curated listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def per_year(amount: Column | str, year: Column | str, as_of_year: int) -> Column:
    """amount / (as_of_year - year) in double; NULL at age zero or on a NULL input.

    Negative for years after as_of_year. The unit is the amount's own.
    """
    age = (F.lit(as_of_year) - _col(year)).cast("double")
    return F.try_divide(_col(amount).cast("double"), age)


def first_of_january(year: Column | str) -> Column:
    """1 January of the year as a date; NULL for a NULL or unrepresentable year."""
    y = _col(year)
    return F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))


def run_instant(run_ts: dt.datetime | None) -> Column:
    """The run's processing time as a timestamp literal.

    A naive datetime is taken as UTC so the value does not depend on the session's
    time zone. Without one, the query's start time is used.
    """
    if run_ts is None:
        return F.current_timestamp()
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts)


def linear_features(price: Column | str, mileage: Column | str, count: int = 5) -> dict[str, Column]:
    """derived_i = price * i + mileage in double for i < count; all NULL if either is NULL."""
    p = _col(price).cast("double")
    m = _col(mileage).cast("double")
    return {f"derived_{i}": p * F.lit(float(i)) + m for i in range(count)}


def lowercase(c: Column | str) -> Column:
    """Unicode lower case, nothing trimmed."""
    return F.lower(_col(c))
