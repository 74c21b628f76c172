"""Listings and gate figures kept current: any order of arrival, any batches, any stops."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lotwash.jobs import landed, streams
from lotwash.jobs.params import AS_OF_YEAR
from lotwash.plans.listings import clean, curate, curated_columns
from lotwash.streaming import refresh


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """The landed rows in files that cut through deliveries, with one file delivered again, shorter."""
    folder = tmp_path_factory.mktemp("parts")
    rows = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    again = rows.where((F.col("source_file") == rows.first()["source_file"]) & (F.col("line_no") < 50))
    late = again.withColumn("landed_at", F.expr("landed_at + interval 40 days")).withColumn("price_cell", F.lit("12345"))
    rows.unionByName(late).repartition(6).write.parquet(str(folder / "rows"))
    return str(folder / "rows"), [f for f in os.listdir(folder / "rows") if f.startswith("part-")]


def _arrive(parts, tmp_path, seed, start):
    """Land the files in random order, two or more at a time, running the stream after each."""
    source, names = parts
    names = random.Random(seed).sample(names, len(names))
    (tmp_path / "landing").mkdir()
    for some in (names[:2], names[2:3], [], names[3:]):
        for name in some:
            os.link(f"{source}/{name}", tmp_path / "landing" / name)
        start(str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "progress"))


@pytest.mark.parametrize("seed", [1, 2])
def test_only_the_latest_delivery_of_a_file_counts(spark, parts, tmp_path, seed):
    rows = spark.read.parquet(parts[0])
    _arrive(parts, tmp_path, seed, lambda landing, out, progress: refresh.start_refresh(
        spark, landing, rows.schema, out, progress, AS_OF_YEAR, files_per_batch=1 + seed).awaitTermination())
    latest = rows.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    want = (curate(clean(rows.join(latest, ["source_file", "landed_at"])), AS_OF_YEAR).select(*curated_columns())
            .dropDuplicates(["source_file", "line_no"]).drop("audit_timestamp"))
    got = refresh.read_current_listings(spark, str(tmp_path / "out"), rows.schema).drop("audit_timestamp")
    found = sorted(map(tuple, got.collect()), key=str)
    assert found and found == sorted(map(tuple, want.collect()), key=str)


def test_a_delivery_without_a_usable_row_still_replaces_the_file(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/listing_rows.parquet")
    name = rows.first()["source_file"]
    empty = rows.where(F.col("source_file") == name).limit(3).withColumns({"landed_at": F.expr("landed_at + interval 90 days"), "price_cell": F.lit("n/a")})
    for i, part in enumerate((rows, empty)):
        refresh.delivered_listings(part, AS_OF_YEAR).write.parquet(str(tmp_path / f"batch_id={i}"))
    got = refresh.read_current_listings(spark, str(tmp_path), rows.schema)
    assert got.where(F.col("source_file") == name).count() == 0 and got.count() > 0


def test_gate_totals_equal_a_recount(spark, parts, tmp_path):
    rows = spark.read.parquet(parts[0])
    _arrive(parts, tmp_path, 3, lambda landing, out, progress: refresh.start_gate_totals(
        spark, landing, rows.schema, out, progress, files_per_batch=2).awaitTermination())
    got = sorted(refresh.read_gate_totals(spark, str(tmp_path / "out")).collect(), key=lambda r: (r["landed_at"], r["source_file"]))
    assert len(got) == rows.select("source_file", "landed_at").distinct().count()
    for at in (0, 1, len(got) // 2, len(got) - 1):
        last = got[at]
        up_to = rows.where(F.struct("landed_at", "source_file") <= F.struct(F.lit(last["landed_at"]), F.lit(last["source_file"])))
        up_to.write.mode("overwrite").parquet(str(tmp_path / "sofar" / "listing_rows.parquet"))
        spark.catalog.refreshByPath(str(tmp_path / "sofar"))
        gate = [r["observed"] for r in landed.raw_listing_validation(spark, str(tmp_path / "sofar")).orderBy("position").collect()]
        assert [last["rows"], *gate[10:]] == [gate[0], *[last[n] for n in ("make_missing", "model_missing", "year_missing", "price_missing", "mileage_missing", "year_coverage")]]
        keys = clean(up_to).select("car_make", "model_name", "year").distinct().count()
        assert abs(last["distinct_keys"] - keys) <= 0.02 * keys


def test_packaged_stream_jobs(spark, sf001):
    assert streams.current_listings_refresh(spark, sf001).columns == curated_columns()
    totals = streams.running_gate_totals(spark, sf001)
    assert totals.agg(F.max("rows")).first()[0] == spark.read.parquet(f"{sf001}/listing_rows.parquet").count()
    want = landed.curate_listings(spark, sf001).drop("audit_timestamp")
    got = streams.listings_stream_ingest(spark, sf001).drop("audit_timestamp")
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
