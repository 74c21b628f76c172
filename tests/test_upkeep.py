"""Dropped rows, make spellings, and the two estimates over landed rows."""

import re
from collections import Counter

from pyspark.sql import functions as F

from lotwash.functions.parsing import is_missing, parse_year
from lotwash.jobs import landed

CELLS = "make_cell string, model_cell string, year_cell string, price_cell string, mileage_cell string"


def test_make_spelling_map_equals_brute_force(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/listing_rows.parquet").where(~is_missing("make_cell"))
    counts = Counter(r[0] for r in cells.select("make_cell").collect())
    groups: dict[str, Counter] = {}
    group = lambda make: re.sub(r"[\W_]", "", make.lower()) or make.strip()
    for make, n in counts.items():
        groups.setdefault(group(make), Counter())[make.strip()] += n
    want = {(make, min(groups[group(make)].items(), key=lambda x: (-x[1], x[0]))[0], n) for make, n in counts.items()}
    assert {tuple(r) for r in landed.make_spelling_map(spark, sf001).collect()} == want


def test_make_year_groups_after_skew(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/listing_rows.parquet").select("make_cell", parse_year("year_cell")).collect()
    want = len({tuple(r) for r in rows} | {("Toyota", r[1]) for r in rows})
    assert landed.make_year_groups_after_skew(spark, sf001).first()[0] == want


def test_duplicate_key_estimate_is_close(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/listing_rows.parquet")
    exact = rows.select("make_cell", "model_cell", parse_year("year_cell")).distinct().count()
    got = landed.duplicate_key_estimate(spark, sf01).first()
    assert got["rows"] == rows.count()
    assert abs(got["distinct_keys"] - exact) <= 0.03 * exact


def test_listing_sample_page_holds_input_rows(spark, sf001):
    keys = ["source_file", "line_no", "landed_at", "make_cell", "model_cell"]
    rows = Counter(map(tuple, spark.read.parquet(f"{sf001}/listing_rows.parquet").select(*keys).collect()))
    page = landed.listing_sample_page(spark, sf001)
    taken = Counter(map(tuple, page.select(*keys).collect()))
    assert taken <= rows and taken.total() == min(50_000, rows.total())
    assert page.where(F.col("price_usd").isNotNull()).count() > 0
