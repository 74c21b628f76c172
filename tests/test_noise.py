"""Dirty-data operators: exact forms, rates within three binomial standard deviations,
and repeatable output for a seed (listings made up for the test)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from lotwash.config import CELL_COLUMNS, MISSING_MARKERS
from lotwash.functions import parse_count, parse_number, parse_year
from lotwash.jobs import landed as landed_jobs
from lotwash.operators import analytics as an
from lotwash.operators import noise
from lotwash.plans import listings as lp

N = 20000


def listings(spark):
    return spark.range(N).select(
        F.col("id").alias("listing_id"),
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.concat(F.lit("Make"), (F.col("id") % 7).cast("string")))
        .alias("car_make"),
        F.concat(F.lit("Model"), (F.col("id") % 11).cast("string")).alias("model_name"),
        (F.lit(1990) + F.col("id") % 35).cast("int").alias("year"),
        (F.lit(2000) + F.col("id") % 93000).cast("float").alias("price_usd"),
        (F.col("id") * 17 % 350000).cast("float").alias("mileage_km"),
        F.lit("Red").alias("color"), F.lit("Gas").alias("fuel_type"),
        (F.lit(1) + F.col("id") % 5).cast("int").alias("num_owners"))


def within(count, n, p):
    return abs(count - n * p) <= 3 * math.sqrt(n * p * (1 - p))


def test_inject_missing(spark):
    df = listings(spark)
    rates = {"model_name": 0.06, "color": 0.10}
    out = noise.inject_missing(df, ["listing_id"], rates, seed=3)
    joined = out.alias("o").join(df.alias("i"), "listing_id")
    markers = [m for m in MISSING_MARKERS if m is not None]
    for col, rate in rates.items():
        changed = joined.filter(~F.col(f"o.{col}").eqNullSafe(F.col(f"i.{col}")))
        bad = changed.filter(F.col(f"o.{col}").isNotNull() & ~F.col(f"o.{col}").isin(markers))
        assert bad.count() == 0
        replaced = out.filter(F.col(col).isNull() | F.col(col).isin(markers)).count()
        assert within(replaced, N, rate)
    again = noise.inject_missing(df, ["listing_id"], rates, seed=3)
    assert out.exceptAll(again).count() == 0


def test_swap_columns(spark):
    df = listings(spark)
    out = noise.swap_columns(df, ["listing_id"], p=0.03, seed=5)
    j = out.alias("o").join(df.alias("i"), "listing_id")
    same = F.col("o.car_make").eqNullSafe(F.col("i.car_make")) & F.col("o.model_name").eqNullSafe(F.col("i.model_name"))
    swap = F.col("o.car_make").eqNullSafe(F.col("i.model_name")) & F.col("o.model_name").eqNullSafe(F.col("i.car_make"))
    assert j.filter(~(same | swap)).count() == 0
    assert within(j.filter(~same).count(), N, 0.03)


def test_misplace_values(spark):
    df = spark.range(N).select(F.col("id"), F.lit("100 km").alias("mileage_cell"))
    out = noise.misplace_values(df, ["id"], "mileage_cell", 0.02, 5000, 80000, seed=9)
    changed = out.filter(F.col("mileage_cell") != "100 km")
    assert changed.filter(~F.col("mileage_cell").rlike(r"^\$[1-9][0-9]*$")).count() == 0
    amounts = changed.select(F.substring("mileage_cell", 2, 10).cast("int").alias("a"))
    lo, hi = amounts.agg(F.min("a"), F.max("a")).first()
    assert 5000 <= lo and hi <= 80000
    assert within(changed.count(), N, 0.02)


def test_pad_whitespace(spark):
    df = spark.range(N).select(F.col("id"), F.when(F.col("id") % 4 == 0, F.lit(None))
                               .when(F.col("id") % 4 == 1, F.lit("")).otherwise(F.lit("x")).alias("c"))
    out = noise.pad_whitespace(df, ["id"], ["c"], p=0.05, seed=1)
    assert out.filter(F.col("c").isNull()).count() == N // 4
    assert out.filter(F.col("c") == "").count() == N // 4
    assert out.filter(~F.col("c").isin("x", "  x  ", "")).count() == 0
    assert within(out.filter(F.col("c") == "  x  ").count(), N // 2, 0.05)


def test_skew_key(spark):
    df = listings(spark)
    out = an.skew_key(df, ["listing_id"], "car_make", "Toyota", 0.8, seed=4)
    j = out.alias("o").join(df.alias("i"), "listing_id")
    assert j.filter(~(F.col("o.car_make") == "Toyota") & ~F.col("o.car_make").eqNullSafe(F.col("i.car_make"))).count() == 0
    assert within(j.filter(F.col("o.car_make") == "Toyota").count(), N, 0.8)


def test_vary_formats_round_trip(spark):
    df = listings(spark)
    out = noise.vary_formats(df, ["listing_id"], seed=2)
    assert out.filter(F.col("year_text").isNull() & F.col("year").isNotNull()).count() > 0
    # Whatever the format, parsing never yields a different year; plain formats give it back.
    wrong = out.filter(parse_year("year_text").isNotNull() & (parse_year("year_text") != F.col("year")))
    assert wrong.count() == 0
    plain = out.filter(F.col("price_text").rlike(r"^\$?[0-9,]+(\.00?)?( USD)?$"))
    assert plain.filter(parse_number("price_text") != F.col("price_usd")).count() == 0
    owners = out.filter(F.col("owners_text").rlike("^[0-9]"))
    assert owners.filter(parse_count("owners_text") != F.col("num_owners")).count() == 0
    shares = out.groupBy("price_text").count()
    assert shares.count() > 10


def test_synthesize_listings(spark):
    out = noise.synthesize_listings(spark.range(N).withColumnRenamed("id", "k"), ["k"], seed=8)
    stats = out.agg(F.min("year"), F.max("year"), F.min("price_usd"), F.max("price_usd"), F.min("num_owners"),
                    F.max("num_owners"), F.countDistinct("car_make"), F.countDistinct("color")).first()
    assert (stats[0], stats[1]) == (1990, 2024) and 2000 <= stats[2] and stats[3] <= 95000
    assert (stats[4], stats[5]) == (1, 5)
    assert stats[6] == len(noise.MAKES) and stats[7] == len(noise.COLORS)


def test_dirty_cells_profiles(spark):
    from lotwash.operators import quality as q
    from lotwash.plans.synthetic import dirty_listing_cells
    keys = spark.range(N).withColumnRenamed("id", "k")
    harsh = dirty_listing_cells(keys, ["k"], seed=42, passing=False)
    share = harsh.agg(F.avg(parse_year("year_cell").isNotNull().cast("double"))).first()[0]
    # Three of seven year formats keep four digits and 7% of years are blanked: 39.9%.
    assert abs(share - 3 / 7 * 0.93) < 0.015
    assert harsh.filter(F.col("make_cell") == "").count() == 0
    rep = {r["position"]: r["status"] for r in q.raw_gate(harsh).collect()}
    assert rep[16] == "fail"
    passing = dirty_listing_cells(keys, ["k"], seed=42, passing=True)
    assert all(r["status"] == "pass" for r in q.raw_gate(passing).collect())
    again = dirty_listing_cells(keys, ["k"], seed=42, passing=True)
    assert passing.exceptAll(again).count() == 0


def test_copies_of_a_row_draw_apart_and_repeatably(spark, tmp_path):
    """A thousand equal landed rows, made up for the test."""
    row = ("landing/a.csv", 7, dt.datetime(2026, 1, 1), *["12"] * len(CELL_COLUMNS))
    schema = "source_file string, line_no bigint, landed_at timestamp, " + ", ".join(f"{c} string" for c in CELL_COLUMNS)
    spark.createDataFrame([row] * 1000, schema).write.parquet(str(tmp_path / "listing_rows.parquet"))
    for job in (landed_jobs.misplace_mileage, landed_jobs.pad_whitespace):
        first, second = (sorted(map(tuple, job(spark, str(tmp_path)).collect())) for _ in range(2))
        assert first == second and len(set(first)) > 5
    parts = lp.skewed_parts(spark.read.parquet(str(tmp_path / "listing_rows.parquet"))).where("car_make = 'Toyota'")
    assert parts.select("weight").distinct().count() > 20
