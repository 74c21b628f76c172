"""The load and the daily run on built tables (rows made up for the test)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lotwash.config import CELL_COLUMNS
from lotwash.operators.quality import GateFailure
from lotwash.operators.rows import keep_since
from lotwash.plans import listings as lp

RUN = dt.datetime(2024, 6, 1, 6, 0, tzinfo=dt.timezone.utc)
LANDED = ("source_file string, line_no bigint, landed_at timestamp, "
          + ", ".join(f"{c} string" for c in CELL_COLUMNS))


def landed(spark, n=150, year="2015", price="$45,500"):
    rows = [(f"f{i % 3}.csv", i, RUN, "Toyota", "Camry", year if i % 5 else "2019", price, "100,000 km",
             "RED", "gas", "2") for i in range(n)]
    return spark.createDataFrame(rows, LANDED)


def targets(tmp_path, name="t"):
    return lp.LoadTargets(str(tmp_path / "curated"), f"pipeline_{name}", str(tmp_path / "table"))


def test_curate_boundaries(spark):
    rows = [("a", "m", y, p, 1.0, "Red", "g", 1) for y, p in
            [(1990, 500.0), (2024, 200000.0), (1989, 1000.0), (2025, 1000.0), (2000, 499.0), (2000, 200001.0),
             (None, 1000.0), (2000, None)]]
    rows.append((None, "m", 2000, 1000.0, 1.0, "Red", "g", 1))
    rows.append(("N/A", "m", 2000, 1000.0, 1.0, None, "g", 1))
    df = spark.createDataFrame(rows, "car_make string, model_name string, year int, price_usd float, "
                               "mileage_km float, color string, fuel_type string, num_owners int")
    got = lp.curate(df, 2024, RUN).collect()
    assert sorted((r["year"], r["price_usd"]) for r in got) == [(1990, 500.0), (2000, 1000.0), (2024, 200000.0)]
    by_year = {r["year"]: r for r in got}
    assert by_year[2024]["total_miles_per_year"] is None
    assert by_year[1990]["color"] == "red" and by_year[2000]["color"] is None
    assert by_year[1990]["listing_date"] == dt.date(1990, 1, 1)


def test_cutoff_rules(spark):
    base = spark.createDataFrame([(RUN, dt.date(2019, 1, 1)), (RUN, dt.date(2020, 1, 1))],
                                 "audit_timestamp timestamp, listing_date date")
    assert keep_since(base, None).count() == 2
    assert keep_since(base, "2024-06-01").count() == 2
    assert keep_since(base, "2024-06-02").count() == 0
    assert keep_since(base, "2020-01-01", "listing_date").count() == 1
    for bad in ("2020-13-01", "20200101", "yesterday", "2020-1-1"):
        with pytest.raises(ValueError):
            keep_since(base, bad)
    second_early = spark.createDataFrame([(dt.datetime(2024, 5, 31, 23, 59, 59, tzinfo=dt.timezone.utc),)],
                                         "audit_timestamp timestamp")
    assert keep_since(second_early, "2024-06-01").count() == 0


def test_etl_writes_publishes_and_reruns(spark, tmp_path):
    t = targets(tmp_path, "ok")
    out = lp.run_etl(spark, landed(spark), t, 2024, RUN)
    assert out.count() == 150
    assert out.columns == lp.curated_columns()
    years = sorted(d for d in os.listdir(t.curated_path) if d.startswith("year="))
    assert years == ["year=2015", "year=2019"]
    again = lp.run_etl(spark, landed(spark, year="2016"), t, 2024, RUN)
    assert again.count() == 150
    assert sorted(d for d in os.listdir(t.curated_path) if d.startswith("year=")) == ["year=2016", "year=2019"]
    assert sorted(r[0] for r in spark.table(t.table_name).select("year").distinct().collect()) == [2016, 2019]


def test_failed_gate_writes_nothing(spark, tmp_path):
    t = targets(tmp_path, "fail")
    lp.run_etl(spark, landed(spark), t, 2024, RUN)
    before = sorted(os.listdir(t.curated_path))
    with pytest.raises(GateFailure, match="check_null_rate"):
        lp.run_etl(spark, landed(spark, year="'15"), t, 2024, RUN)
    assert sorted(os.listdir(t.curated_path)) == before
    with pytest.raises(GateFailure, match="check_min_rows"):
        lp.run_etl(spark, landed(spark, n=99), t, 2024, RUN)


def test_daily_run_stops_at_raw_gate(spark, tmp_path):
    t = targets(tmp_path, "daily")
    summary = str(tmp_path / "summary")
    bad = landed(spark).withColumn("year_cell", F.lit("n/a"))
    with pytest.raises(GateFailure, match="check_missing_rate"):
        lp.run_daily(spark, bad, t, summary, 2024, RUN)
    assert not os.path.exists(t.curated_path) and not os.path.exists(summary)
    out = lp.run_daily(spark, landed(spark), t, summary, 2024, RUN)
    assert out.count() == 150
    written = spark.read.parquet(summary)
    assert written.agg(F.sum("total_listings")).first()[0] == 150 * 2000


def test_analytics_result(spark, tmp_path):
    res = lp.run_analytics(landed(spark, n=300), str(tmp_path / "s"))
    summary = {r["car_make"]: r["total_listings"] for r in spark.read.parquet(res.summary_path).collect()}
    assert summary == {"Toyota": 600000}
    assert res.pair_count == 600000 ** 2
    assert res.make_year_groups == 2
