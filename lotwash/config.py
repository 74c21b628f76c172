"""Names, vocabularies and thresholds of the used-car listing feeds.

Everything here is a plain constant or a frozen dataclass so that operators can take
the values as defaults and callers can override them per run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eight header names dealers' feeds write, in their standard order; the spaces
# are part of the names.
RAW_HEADERS: tuple[str, ...] = (
    "Car Make",
    "model_NAME",
    "YEAR ",
    "price($)",
    "Mileage(km) ",
    "colour/Color",
    " fuel_Type",
    "No. of Owners",
)

# Columns of the landed-rows table holding the cells under each standard header.
CELL_COLUMNS: tuple[str, ...] = (
    "make_cell",
    "model_cell",
    "year_cell",
    "price_cell",
    "mileage_cell",
    "colour_cell",
    "fuel_cell",
    "owners_cell",
)

# The project's snake-case names for the same eight fields.
TYPED_COLUMNS: tuple[str, ...] = (
    "car_make",
    "model_name",
    "year",
    "price_usd",
    "mileage_km",
    "color",
    "fuel_type",
    "num_owners",
)

HEADER_TO_TYPED: dict[str, str] = dict(zip(RAW_HEADERS, TYPED_COLUMNS))
CELL_TO_TYPED: dict[str, str] = dict(zip(CELL_COLUMNS, TYPED_COLUMNS))
CELL_TO_HEADER: dict[str, str] = dict(zip(CELL_COLUMNS, RAW_HEADERS))

# A listing is unusable without these.
CRITICAL_TYPED: tuple[str, ...] = TYPED_COLUMNS[:5]
CRITICAL_CELLS: tuple[str, ...] = CELL_COLUMNS[:5]
CRITICAL_HEADERS: tuple[str, ...] = RAW_HEADERS[:5]

# Soft key of a listing: repeats of it are reported, never removed.
SOFT_KEY: tuple[str, ...] = ("car_make", "model_name", "year")

# Cell values that the raw checks count as missing, after stripping surrounding
# white space and lowercasing.
MISSING_TOKENS: tuple[str, ...] = ("", "n/a", "na", "null", "none", "#n/a", "-", "unknown")

# Markers that feeds write for a missing value (None is an empty CSV field).
MISSING_MARKERS: tuple[str | None, ...] = (None, "", "N/A", "NA", "n/a", "#N/A", "null", "NULL", "-")

# White space that surrounds cells: every character Python's str.strip removes
# (spaces, tabs, no-break spaces and the other Unicode separators), by that rule.
WHITESPACE_CHARS: str = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in WHITESPACE_CHARS) + "]"

HOT_MAKE = "Toyota"


@dataclass(frozen=True)
class Thresholds:
    """Limits of the quality gates and of the curation filters."""

    min_rows: int = 100
    max_missing_share: float = 0.5
    min_year_coverage: float = 0.5
    max_null_share: float = 0.5
    max_bad_year_share: float = 0.1
    year_floor: int = 1990
    price_floor: float = 500.0
    price_ceiling: float = 200000.0


@dataclass(frozen=True)
class AnalyticsSettings:
    """Parameters of the skew analytics job."""

    copies: int = 2000
    hot_make: str = HOT_MAKE
    hot_share: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class NoiseRates:
    """Per-column chance that a value is replaced by a missing marker."""

    rates: dict[str, float] = field(
        default_factory=lambda: {
            "car_make": 0.05,
            "model_name": 0.06,
            "color": 0.10,
            "fuel_type": 0.07,
        }
    )


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_ANALYTICS = AnalyticsSettings()
