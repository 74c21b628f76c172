"""Splitting raw CSV lines into fields with Catalyst expressions.

A line splits at commas outside double quotes; a field that starts and ends with a
quote loses those quotes and each doubled quote inside becomes one. Every other
character, spaces, tabs, no-break spaces and byte-order marks included, is kept.

The tokenizer is one regular expression whose loops are possessive and advance by
whole runs, so it does not backtrack or recurse per character and is safe on long
pasted descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field: runs of plain characters and complete quoted sections, then possibly an
# unterminated quoted section running to the end of the line, then the comma that
# ends it (the line gets a trailing comma appended first).
_FIELD = r'((?:[^",]++|"[^"]*+")*+(?:"[^"]*)?),'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """array<string> of the line's fields, quotes decoded; an empty field is ''."""
    raw = F.regexp_extract_all(F.concat(_col(line), F.lit(",")), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def last_position(names: Column, name: str) -> Column:
    """1-based position of the last element equal to name; 0 when absent."""
    p = F.array_position(F.reverse(names), F.lit(name))
    return F.when(p > 0, F.size(names) - p + F.lit(1)).otherwise(F.lit(0)).cast("int")


def field_at(fields: Column, position: Column) -> Column:
    """The field at a 1-based position; NULL when absent, past the end or empty."""
    v = F.when(position > 0, F.try_element_at(fields, position))
    return F.when(v != F.lit(""), v)


def repeated_names(names: Column) -> Column:
    """Number of distinct names that occur two or more times."""
    dup = F.filter(names, lambda x: F.size(F.filter(names, lambda y: y == x)) > 1)
    return F.size(F.array_distinct(dup))
