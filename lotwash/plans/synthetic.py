"""Repeatable dirty listing feeds, drawn for the keys of any table.

The same steps a careless dealer feed goes through, in order: a listing drawn from the
vocabularies and ranges, numbers rendered in varied text formats, values replaced by
missing markers at per-column rates, make and model swapped, a dollar amount pasted
into mileage, and cells padded with spaces. Every decision is a keyed draw, so the
same keys and seed always give the same cells, on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.config import CELL_COLUMNS
from lotwash.operators import noise

# Chance that each raw cell is replaced by a missing marker, in cell-column order.
CELL_MISSING_RATES = {
    "make_cell": 0.05,
    "model_cell": 0.06,
    "year_cell": 0.07,
    "price_cell": 0.09,
    "mileage_cell": 0.08,
    "colour_cell": 0.10,
    "fuel_cell": 0.07,
    "owners_cell": 0.08,
}

# Share of years written as plain digits in the profile whose feeds pass the raw gate;
# the harsh profile draws year formats evenly, as the original feeds did.
PASSING_PLAIN_YEARS = 0.5


def dirty_listing_cells(keys_df: DataFrame, keys: Sequence[Column | str], seed: int = 42,
                        passing: bool = True) -> DataFrame:
    """The key columns of keys_df plus the eight raw cell columns of a dirty feed.

    Empty strings come out as NULL, as a CSV round trip gives them.
    """
    key_cols = [k for k in keys_df.columns]
    drawn = noise.synthesize_listings(keys_df.select(*key_cols), keys, seed)
    shaped = noise.vary_formats(drawn, keys, seed,
                                plain_year_share=PASSING_PLAIN_YEARS if passing else 0.0)
    cells = shaped.select(
        *key_cols,
        F.col("car_make").alias("make_cell"),
        F.col("model_name").alias("model_cell"),
        F.col("year_text").alias("year_cell"),
        F.col("price_text").alias("price_cell"),
        F.col("mileage_text").alias("mileage_cell"),
        F.col("color").alias("colour_cell"),
        F.col("fuel_type").alias("fuel_cell"),
        F.col("owners_text").alias("owners_cell"),
    )
    cells = noise.inject_missing(cells, keys, CELL_MISSING_RATES, seed)
    cells = noise.swap_columns(cells, keys, "make_cell", "model_cell", 0.03, seed)
    cells = noise.misplace_values(cells, keys, "mileage_cell", 0.02, 5000, 80000, seed)
    cells = noise.pad_whitespace(cells, keys, CELL_COLUMNS, 0.05, "  ", seed)
    return cells.withColumns({c: F.when(F.col(c) != F.lit(""), F.col(c)) for c in CELL_COLUMNS})
