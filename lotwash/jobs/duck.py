"""DuckDB spellings of the column rules, for the reference SQL that tests compare the
jobs with. Each function returns SQL text for one expression over a column name."""

from __future__ import annotations

from lotwash.config import MISSING_TOKENS, WHITESPACE_CLASS
from lotwash.jobs.params import AS_OF_YEAR

# The white space Python's str.strip removes, as a character class RE2 also reads.
WS = WHITESPACE_CLASS

RUN_TS_SQL = "TIMESTAMPTZ '2026-12-31 06:00:00+00'"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def parse_year(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]{{4}})', 1), '') AS INTEGER)"


def parse_number(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9.]', '', 'g'), '') AS FLOAT)"


def parse_count(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]+)', 1), '') AS INTEGER)"


def is_missing(c: str) -> str:
    tokens = ", ".join(q(t) for t in MISSING_TOKENS)
    return (f"({c} IS NULL OR lower(regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')) "
            f"IN ({tokens}))")


def has_four_digits(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '\\p{{Nd}}{{4}}'), false)"


def per_year(amount: str, year: str) -> str:
    return f"(CAST({amount} AS DOUBLE) / NULLIF(CAST({AS_OF_YEAR} - {year} AS DOUBLE), 0))"


def share(count: str, rows: str) -> str:
    return f"(CAST({count} AS DOUBLE) / NULLIF(CAST({rows} AS DOUBLE), 0))"


def status_above(obs: str, thr: float) -> str:
    return f"CASE WHEN {obs} IS NULL OR {obs} > {thr} THEN 'fail' ELSE 'pass' END"


def status_below(obs: str, thr: float) -> str:
    return f"CASE WHEN {obs} IS NULL OR {obs} < {thr} THEN 'fail' ELSE 'pass' END"


def report_row(position: int | None, name: str, column: str | None, obs: str, thr: float,
               status: str, source: str, keep: str = "") -> str:
    col = "CAST(NULL AS VARCHAR)" if column is None else q(column)
    pos = "" if position is None else f"CAST({position} AS INTEGER) AS position, "
    return (f"SELECT {keep}{pos}{q(name)} AS check_name, {col} AS column_name, "
            f"CAST({obs} AS DOUBLE) AS observed, CAST({thr} AS DOUBLE) AS threshold, "
            f"{status} AS status FROM {source}")


TYPED_FROM_CELLS = f"""
    make_cell AS car_make, model_cell AS model_name, {parse_year('year_cell')} AS year,
    {parse_number('price_cell')} AS price_usd, {parse_number('mileage_cell')} AS mileage_km,
    colour_cell AS color, fuel_cell AS fuel_type, {parse_count('owners_cell')} AS num_owners"""

CLEAN_LISTINGS = f"SELECT source_file, line_no, landed_at, {TYPED_FROM_CELLS} FROM listing_rows"


def curated_from(typed: str, keys: str) -> str:
    """Curation of a typed relation; keys are the leading columns to carry."""
    return f"""
    SELECT {keys}, car_make, model_name, year, price_usd, mileage_km, lower(color) AS color,
           fuel_type, num_owners, {per_year('mileage_km', 'year')} AS total_miles_per_year,
           {RUN_TS_SQL} AS audit_timestamp, make_date(year, 1, 1) AS listing_date
    FROM ({typed}) t
    WHERE car_make IS NOT NULL AND model_name IS NOT NULL AND year IS NOT NULL
      AND price_usd IS NOT NULL AND mileage_km IS NOT NULL
      AND year BETWEEN 1990 AND {AS_OF_YEAR} AND price_usd BETWEEN 500 AND 200000"""


CURATE_LISTINGS = curated_from(CLEAN_LISTINGS, "source_file, line_no, landed_at")


# The CSV field rule in RE2 (no possessive loops there; RE2 never backtracks).
FIELD_RE = r'((?:[^",]|"[^"]*")*(?:"[^"]*)?),'


def split_fields(line: str) -> str:
    return (f"list_transform(regexp_extract_all({line} || ',', {q(FIELD_RE)}, 1), "
            "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
            "THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")


def last_position(names: str, name: str) -> str:
    return (f"(CASE WHEN list_contains({names}, {q(name)}) "
            f"THEN len({names}) - list_position(list_reverse({names}), {q(name)}) + 1 ELSE 0 END)")


def field_at(fields: str, pos: str) -> str:
    return f"(CASE WHEN {pos} > 0 AND {pos} <= len({fields}) THEN NULLIF({fields}[{pos}], '') END)"
