"""Column expressions that read numbers out of free-text cells.

All parsers are lossy on purpose and never raise: a cell that does not fit the rule
becomes NULL, whatever the session's ANSI setting, because every cast is a try_cast.
They are plain Catalyst expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwash.config import MISSING_TOKENS, WHITESPACE_CHARS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nonempty(c: Column) -> Column:
    # An empty string is NULL before any cast: a failed cast costs far more than the
    # comparison, and most unparsable cells end up empty here.
    return F.nullif(c, F.lit(""))


def parse_year(c: Column | str) -> Column:
    """First run of four ASCII digits, as an int; NULL when there is none.

    '2015 model', 'MY2015' and '2015/16' give 2015; '15', "'15" and full-width digits
    give NULL. No range check.
    """
    return _nonempty(F.regexp_extract(_col(c), r"([0-9]{4})", 1)).try_cast("int")


def parse_number(c: Column | str) -> Column:
    """Deletes every character but ASCII digits and dots and reads the rest as a float.

    Units and currency signs are dropped, never converted: '45k' is 45, '-500' is 500,
    '62150.4 miles' is 62150.4 rounded to 32 bits. A lone dot or two dots give NULL.
    """
    return _nonempty(F.regexp_replace(_col(c), r"[^0-9.]", "")).try_cast("float")


def parse_count(c: Column | str) -> Column:
    """First run of ASCII digits as a 32-bit int; NULL without digits or on overflow."""
    return _nonempty(F.regexp_extract(_col(c), r"([0-9]+)", 1)).try_cast("int")


def strip_whitespace(c: Column | str) -> Column:
    """Removes leading and trailing Unicode white space, keeping inner spaces."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True for NULL or a missing marker such as ' N/A ' or 'unknown'; never NULL."""
    c = _col(c)
    return c.isNull() | F.lower(strip_whitespace(c)).isin(list(tokens))


def has_four_digits(c: Column | str) -> Column:
    """True when the cell holds four consecutive Unicode decimal digits; NULL is False.

    Unlike parse_year, full-width and other non-ASCII digits count here.
    """
    return F.coalesce(_col(c).rlike(r"(?U)\d{4}"), F.lit(False))
