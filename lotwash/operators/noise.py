"""Operators that dirty clean listings the way dealers' feeds do, at any scale.

Each decision draws from a keyed hash of (seed, decision, row key), so the output is
the same on every run with the same seed, whatever the partitioning. Rates are per row
and column; rows with equal keys receive equal draws.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.config import MISSING_MARKERS
from lotwash.functions.draws import chance, choice_index, pick, uniform_int

# Vocabularies dealers' feeds draw listings from, spellings and case variants as the
# feeds write them.
MAKES = ("Toyota", "toyota", "TOYOTA", "Ford", "ford", "BMW", "bmw", "B.M.W", "Honda", "HONDA",
         "Chevrolet", "chevy", "Nissan", "nissan", "Hyundai", "VW", "Volkswagen", "volkswagen", "Audi",
         "AUDI")
MODELS = ("Camry", "camry", "Corolla", "F-150", "f150", "F 150", "Civic", "civic", "Mustang", "mustang",
          "Accord", "3 Series", "3series", "Elantra", "Golf", "A4", "Silverado", "silverado", "Altima",
          "Sentra")
COLORS = ("Red", "red", "RED", "Blue", "blue", "BLUE", "White", "white", "Black", "black", "Silver",
          "silver", "SILVER", "Grey", "Gray", "gray", "Green", "green", "N/A", "unknown", "?", "")
FUEL_TYPES = ("Petrol", "petrol", "PETROL", "Gasoline", "gasoline", "Gas", "Diesel", "diesel", "DIESEL",
              "Electric", "electric", "EV", "Hybrid", "hybrid", "HYBRID", "plug-in hybrid", "Unknown", "")

# Inclusive ranges of the drawn numbers: model year, price, mileage, owners.
YEAR_RANGE = (1990, 2024)
PRICE_RANGE = (2000, 95000)
MILEAGE_RANGE = (0, 350000)
OWNERS_RANGE = (1, 5)

# Phrases a feed writes instead of a year; unrelated to the actual value.
YEAR_WORDS = ("nineteen ninety five", "two thousand", "two thousand and five", "twenty ten",
              "twenty twenty")
# Number words for one to five owners.
OWNER_WORDS = ("one", "two", "three", "four", "five")


def _markers() -> list[Column]:
    return [F.lit(m).cast("string") for m in MISSING_MARKERS]


def inject_missing(df: DataFrame, keys: Sequence[Column | str], rates: Mapping[str, float],
                   seed: int = 42) -> DataFrame:
    """With each column's rate, replaces its value by one of the nine missing markers
    (NULL, '', 'N/A', 'NA', 'n/a', '#N/A', 'null', 'NULL', '-'), equally likely."""
    out = {}
    for column, rate in rates.items():
        hit = chance(seed, "missing_" + column, keys, rate)
        marker = pick(seed, "marker_" + column, keys, _markers())
        out[column] = F.when(hit, marker).otherwise(F.col(column).cast("string"))
    return df.withColumns(out)


def swap_columns(df: DataFrame, keys: Sequence[Column | str], a: str = "car_make",
                 b: str = "model_name", p: float = 0.03, seed: int = 42) -> DataFrame:
    """Trades the values of a and b in a share p of rows; one draw serves both columns."""
    hit = chance(seed, f"swap_{a}_{b}", keys, p)
    return df.withColumns({
        a: F.when(hit, F.col(b)).otherwise(F.col(a)),
        b: F.when(hit, F.col(a)).otherwise(F.col(b)),
    })


def misplace_values(df: DataFrame, keys: Sequence[Column | str], column: str = "mileage_cell",
                    p: float = 0.02, lo: int = 5000, hi: int = 80000, seed: int = 42) -> DataFrame:
    """In a share p of rows, overwrites column with '$N', N uniform on lo..hi."""
    hit = chance(seed, "misplace_" + column, keys, p)
    amount = uniform_int(seed, "misplace_amount_" + column, keys, lo, hi)
    return df.withColumn(column, F.when(hit, F.concat(F.lit("$"), amount.cast("string")))
                         .otherwise(F.col(column)))


def pad_whitespace(df: DataFrame, keys: Sequence[Column | str], columns: Sequence[str],
                   p: float = 0.05, pad: str = "  ", seed: int = 42) -> DataFrame:
    """Surrounds a share p of non-empty cells of each column with `pad` on both sides."""
    out = {}
    for column in columns:
        c = F.col(column)
        hit = chance(seed, "pad_" + column, keys, p) & c.isNotNull() & (F.length(c) > 0)
        out[column] = F.when(hit, F.concat(F.lit(pad), c, F.lit(pad))).otherwise(c)
    return df.withColumns(out)


# ---------------------------------------------------------------------------
# Text formats a feed uses for numbers.
# ---------------------------------------------------------------------------

def _two_digits(y: Column) -> Column:
    return F.substring(y.cast("string"), -2, 2)


def year_formats(y: Column, word: Column) -> list[Column]:
    """2015, 15, 2015.0, '15, a year phrase, '2015 model', missing."""
    s = y.cast("string")
    return [s, _two_digits(y), F.concat(s, F.lit(".0")), F.concat(F.lit("'"), _two_digits(y)),
            word, F.concat(s, F.lit(" model")), F.lit(None).cast("string")]


def price_formats(p: Column) -> list[Column]:
    """45500, $45500, $45,500, 45500.00, 45k, N/A, missing, negotiable, 45500.0, 45500 USD."""
    s = p.cast("bigint").cast("string")
    return [s, F.concat(F.lit("$"), s), F.concat(F.lit("$"), F.format_number(p.cast("bigint"), 0)),
            F.concat(s, F.lit(".00")), F.concat(F.floor(p / 1000).cast("string"), F.lit("k")),
            F.lit("N/A"), F.lit(None).cast("string"), F.lit("negotiable"),
            F.concat(s, F.lit(".0")), F.concat(s, F.lit(" USD"))]


def mileage_formats(m: Column) -> list[Column]:
    """100000, 100000 km, 100,000, miles to one decimal, 100000KM, missing, unknown, 100000.0."""
    s = m.cast("bigint").cast("string")
    miles = F.format_string("%.1f", F.round(m.cast("double") / F.lit(1.609), 1))
    return [s, F.concat(s, F.lit(" km")), F.format_number(m.cast("bigint"), 0),
            F.concat(miles, F.lit(" miles")), F.concat(s, F.lit("KM")), F.lit(None).cast("string"),
            F.lit("unknown"), F.concat(s, F.lit(".0"))]


def owner_formats(o: Column, word: Column) -> list[Column]:
    """2, two, '2 owners' ('1 owner'), 2.0, missing, N/A, ordinal (1st, 2nd, 3rd, 4th)."""
    s = o.cast("string")
    suffix = (F.when(o == 1, "st").when(o == 2, "nd").when(o == 3, "rd").otherwise("th"))
    return [s, word, F.concat(s, F.when(o == 1, F.lit(" owner")).otherwise(F.lit(" owners"))),
            F.concat(s, F.lit(".0")), F.lit(None).cast("string"), F.lit("N/A"), F.concat(s, suffix)]


def synthesize_listings(df: DataFrame, keys: Sequence[Column | str], seed: int = 42) -> DataFrame:
    """Adds a freshly drawn listing to every row: car_make, model_name, color and
    fuel_type uniform over the feed vocabularies; year, price_usd, mileage_km and
    num_owners uniform over their inclusive ranges (as int, float, float, int)."""
    def vocab(tag: str, words: Sequence[str]) -> Column:
        return pick(seed, tag, keys, [F.lit(w) for w in words])

    return df.withColumns({
        "car_make": vocab("make", MAKES),
        "model_name": vocab("model", MODELS),
        "year": uniform_int(seed, "year", keys, *YEAR_RANGE).cast("int"),
        "price_usd": uniform_int(seed, "price", keys, *PRICE_RANGE).cast("float"),
        "mileage_km": uniform_int(seed, "mileage", keys, *MILEAGE_RANGE).cast("float"),
        "color": vocab("color", COLORS),
        "fuel_type": vocab("fuel", FUEL_TYPES),
        "num_owners": uniform_int(seed, "owners", keys, *OWNERS_RANGE).cast("int"),
    })


def vary_formats(df: DataFrame, keys: Sequence[Column | str], seed: int = 42,
                 year: str = "year", price: str = "price_usd", mileage: str = "mileage_km",
                 owners: str = "num_owners", plain_year_share: float = 0.0) -> DataFrame:
    """Renders year, price, mileage and owners as text, each in a format drawn per value.

    Adds year_text, price_text, mileage_text and owners_text; NULL inputs stay NULL.
    Prices and mileages are rounded to whole numbers first.
    With plain_year_share, that share of years is written as plain digits and the rest
    spread over all year formats.
    """
    y, p, m, o = F.col(year), F.round(F.col(price)), F.round(F.col(mileage)), F.col(owners)
    year_word = pick(seed, "year_word", keys, [F.lit(w) for w in YEAR_WORDS])
    owner_word = F.element_at(F.array(*[F.lit(w) for w in OWNER_WORDS]),
                              F.least(F.greatest(o, F.lit(1)), F.lit(5)))

    def render(value: Column, formats: list[Column], tag: str) -> Column:
        idx = choice_index(seed, tag, keys, len(formats))
        return F.when(value.isNotNull(), F.element_at(F.array(*formats), idx + F.lit(1)))

    year_text = render(y, year_formats(y, year_word), "year_format")
    if plain_year_share > 0:
        year_text = F.when(y.isNotNull() & chance(seed, "year_plain", keys, plain_year_share),
                           y.cast("string")).otherwise(year_text)
    return df.withColumns({
        "year_text": year_text,
        "price_text": render(p, price_formats(p), "price_format"),
        "mileage_text": render(m, mileage_formats(m), "mileage_format"),
        "owners_text": render(o, owner_formats(o, owner_word), "owner_format"),
    })
