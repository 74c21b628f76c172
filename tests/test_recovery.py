"""Replaced inputs, empty results and repeated headers (all rows are made up for the tests)."""

import datetime as dt

import pandas as pd

from lotwash.__main__ import main
from lotwash.config import RAW_HEADERS
from lotwash.jobs import feeds as feed_jobs
from lotwash.jobs import landed as landed_jobs
from lotwash.jobs import typed as typed_jobs
from lotwash.plans import listings as lp
from lotwash.plans.feeds import gated_load
from lotwash.sources.feeds import FeedBatch

LANDED_AT = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def _drop(folder, name, rows):
    header = ",".join(RAW_HEADERS)
    lines = [header] + ["Toyota,Camry,2015,45500,100000,RED,gas,2"] * rows
    pd.DataFrame({"file_path": name, "line_no": range(1, len(lines) + 1), "landed_at": LANDED_AT, "line": lines}).to_parquet(
        folder / "feed_lines.parquet", coerce_timestamps="us")


def test_a_feed_replaced_in_place_is_read_anew(spark, tmp_path):
    for name, rows in (("one.csv", 3), ("two.csv", 5)):
        _drop(tmp_path, name, rows)
        spark.catalog.refreshByPath(str(tmp_path))
        assert feed_jobs.feed_files_to_typed(spark, str(tmp_path)).count() == rows
        assert {r["file_path"] for r in feed_jobs.csv_scan(spark, str(tmp_path)).collect()} == {name}
        assert feed_jobs.feed_file_validation(spark, str(tmp_path)).count() == 16


def test_a_load_where_every_file_fails_returns_no_rows(spark, tmp_path):
    _drop(tmp_path, "short.csv", 3)
    batch = FeedBatch.of(spark.read.parquet(str(tmp_path / "feed_lines.parquet")))
    got = gated_load(batch, str(tmp_path / "curated"), str(tmp_path / "rejects"), 2026)
    assert got.count() == 0
    assert [r["file_path"] for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == ["short.csv"]


def test_a_cutoff_that_keeps_nothing_publishes_an_empty_table(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    targets = lp.LoadTargets(str(tmp_path / "c"), "nothing_left", str(tmp_path / "t"))
    got = lp.run_etl(spark, rows, targets, 2026, dt.datetime(2026, 12, 31), "2030-01-01")
    assert got.count() == 0 and spark.table("nothing_left").count() == 0


def test_a_repeated_header_fails_the_gate_of_a_csv_file(spark, tmp_path, capsys):
    lines = [",".join([*RAW_HEADERS, "Notes", "Notes"])] + ["Toyota,Camry,2015,45500,100000,RED,gas,2,a,b"] * 150
    (tmp_path / "twice.csv").write_text("\n".join(lines))
    assert main(["validate", "--input", str(tmp_path / "twice.csv")], spark) == 1
    assert "duplicate" in capsys.readouterr().err


def test_formats_round_and_carry_only_texts(spark, tmp_path):
    columns = "listing_id bigint, car_make string, model_name string, year int, price_usd float, mileage_km float, color string, fuel_type string, num_owners int"
    rows = [(i, "a", "b", 2015, 184000.5, 85786.8, "c", "d", 2) for i in range(300)]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "typed_listings.parquet"))
    got = typed_jobs.vary_formats(spark, str(tmp_path)).toPandas()
    assert list(got.columns) == ["listing_id", "year_raw", "price_raw", "mileage_raw", "owners_raw"]
    assert {"184001", "$184,001", "184k"} <= set(got.price_raw) and "184000" not in set(got.price_raw)
    assert {"85787 km", "53317.0 miles"} & set(got.mileage_raw)


def test_ranges_of_stored_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = typed_jobs.curate_typed_listings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(year,1990)" in pushed and "price_usd" in pushed.split("ReadSchema")[0]


def test_skewed_copies_are_counted_whole(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/listing_rows.parquet").count()
    ranking = landed_jobs.skewed_make_year_ranking(spark, sf001).collect()
    assert sum(r["cnt"] for r in ranking) == 2000 * rows
    assert [r["cnt"] for r in ranking] == sorted((r["cnt"] for r in ranking), reverse=True)
    makes = {}
    for r in ranking:
        makes[r["car_make"]] = makes.get(r["car_make"], 0) + r["cnt"]
    assert landed_jobs.skew_pair_count(spark, sf001).first()["pairs"] == sum(n * n for m, n in makes.items() if m is not None)
