"""Column-level building blocks: parsers, derived values, CSV text and keyed draws."""

from lotwash.functions.csvtext import field_at, last_position, repeated_names, split_fields
from lotwash.functions.derive import (
    first_of_january,
    linear_features,
    lowercase,
    per_year,
    run_instant,
)
from lotwash.functions.draws import binomial, chance, keyed_hash, pick, uniform, uniform_int
from lotwash.functions.parsing import (
    has_four_digits,
    is_missing,
    parse_count,
    parse_number,
    parse_year,
    strip_whitespace,
)

__all__ = [
    "binomial",
    "chance",
    "field_at",
    "first_of_january",
    "has_four_digits",
    "is_missing",
    "keyed_hash",
    "last_position",
    "linear_features",
    "lowercase",
    "parse_count",
    "parse_number",
    "parse_year",
    "per_year",
    "pick",
    "repeated_names",
    "run_instant",
    "split_fields",
    "strip_whitespace",
    "uniform",
    "uniform_int",
]
