"""Versioned tables and the published view: readers never see a broken load (rows made up here)."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from lotwash.plans import listings as lp
from lotwash.sources import versions


def _rows(spark, values, breaks=False):
    """(id, year); with `breaks`, the task that writes the last row dies after others have written."""
    df = spark.createDataFrame([(v, 2010 + v % 3) for v in values], "id bigint, year int").repartition(3)
    return df.withColumn("id", F.when(F.col("id") < max(values), F.col("id")).otherwise(F.raise_error(F.lit("killed")).cast("bigint"))) if breaks else df


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_readers_find_the_last_complete_version(spark, tmp_path):
    table = str(tmp_path / "listings")
    with pytest.raises(PySparkException):
        versions.publish(_rows(spark, range(9), breaks=True), table)
    with pytest.raises(versions.NoSuchVersion):
        versions.read(spark, table)
    assert versions.publish(_rows(spark, [1, 2, 2]), table) == 1
    held = versions.read(spark, table)
    with pytest.raises(PySparkException):
        versions.publish(_rows(spark, range(9), breaks=True), table)
    assert _ids(versions.read(spark, table)) == [1, 2, 2]
    assert versions.publish(_rows(spark, [5]), table) == 2
    assert versions.read(spark, table).collect() == [(5, 2012, 2)]
    assert _ids(held) == [1, 2, 2] and _ids(versions.read(spark, table, 1)) == [1, 2, 2]


def test_return_to_an_earlier_version(spark, tmp_path):
    table = str(tmp_path / "listings")
    for values in ([1], [2], [3]):
        versions.publish(_rows(spark, values), table)
    versions.restore(spark, table, 1)
    assert versions.read(spark, table).collect() == [(1, 2011, 1)]
    assert versions.publish(_rows(spark, [4]).limit(0), table) == 4
    assert versions.read(spark, table).collect() == [] and versions.read(spark, table).columns == ["id", "year", "version"]
    log = versions.history(spark, table).orderBy("entry").collect()
    assert [(r["version"], r["rows"]) for r in log] == [(1, 1), (2, 1), (3, 1), (1, 1), (4, 0)]
    with pytest.raises(versions.NoSuchVersion):
        versions.restore(spark, table, 9)


def test_a_load_that_dies_while_writing_leaves_the_published_table(spark, sf001, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    targets = lp.LoadTargets(str(tmp_path / "c"), "surviving_listings", str(tmp_path / "t"))
    run = dt.datetime(2026, 12, 31)
    before = lp.run_etl(spark, rows, targets, 2026, run).count()

    def dies(*args, **kwargs):
        raise RuntimeError("killed between delete and write")

    monkeypatch.setattr(lp, "write_partitioned", dies)
    with pytest.raises(RuntimeError):
        lp.run_etl(spark, rows.limit(2000), targets, 2026, run)
    assert spark.table("surviving_listings").count() == before > 0
