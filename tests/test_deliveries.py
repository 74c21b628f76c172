"""Drift between files and running totals against plain recounting."""

import collections
import datetime as dt
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from lotwash.config import CELL_COLUMNS
from lotwash.operators.running import Total, running_totals
from lotwash.plans import deliveries


def _shape(cell):
    if cell is None:
        return None
    digits = "".join("9" if unicodedata.category(c) == "Nd" else c for c in cell.strip())
    return re.sub(r"[^\W\d_]+", "a", digits)


def _drift(rows, earlier=20):
    first = {}
    for r in rows:
        first[r["source_file"]] = min(first.get(r["source_file"], r["landed_at"]), r["landed_at"])
    shapes, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for r in rows:
        if r["landed_at"] == first[r["source_file"]]:
            sizes[r["source_file"]] += 1
            for column in CELL_COLUMNS:
                shapes[r["source_file"], column][_shape(r[column])] += 1
    files, out = sorted(first, key=lambda f: (first[f], f)), {}
    for at, name in enumerate(files):
        before = files[max(0, at - earlier):at]
        for column in CELL_COLUMNS:
            pooled = sum((shapes[f, column] for f in before), collections.Counter())
            own, total = shapes[name, column], sum(pooled.values())
            out[name, column] = sum(abs(own[s] / sizes[name] - pooled[s] / total) for s in own | pooled) / 2 if before else None
    return out


@pytest.mark.parametrize("block", [1000, 7])
def test_drift_equals_comparing_whole_histograms(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(deliveries, "FILE_BLOCK", block)
    landed = spark.read.parquet(f"{data_root}/odd/listing_rows.parquet")
    want, got = _drift(landed.collect()), deliveries.delivery_drift(landed).collect()
    assert len(got) == len(want)
    for r in got:
        drift = want[r["source_file"], r["column_name"]]
        assert r["drift"] == pytest.approx(drift, abs=1e-9) if drift is not None else r["drift"] is None
        assert r["flagged"] == (drift is not None and drift > 0.3 and r["rows"] >= 100)


def test_a_planted_shift_is_flagged_and_a_repeated_delivery_is_not(spark, sf01):
    landed = spark.read.parquet(f"{sf01}/listing_rows.parquet")
    names = [r[0] for r in landed.groupBy("source_file").agg(F.min("landed_at").alias("at"), F.count("*").alias("n")).where("n > 200").orderBy("at").collect()]
    odd = landed.withColumn("price_cell", F.when(F.col("source_file") == names[-1], F.concat(F.lit("about "), "price_cell")).otherwise(F.col("price_cell")))
    again = odd.where(F.col("source_file") == names[3]).withColumns({"landed_at": F.expr("landed_at + interval 9 days"), "year_cell": F.lit("??")})
    got = {(r["source_file"], r["column_name"]): r for r in deliveries.delivery_drift(odd.unionByName(again)).collect()}
    before = {(r["source_file"], r["column_name"]): r for r in deliveries.delivery_drift(odd).collect()}
    assert got == before and got[names[-1], "price_cell"]["flagged"] and not got[names[3], "year_cell"]["flagged"]


def test_running_totals_over_blocks(spark):
    rng = random.Random(1)
    rows = [(dt.datetime(2026, 1, rng.randint(1, 9), rng.randint(0, 23)), i, rng.randint(-5, 9)) for i in range(500)]
    got = running_totals(spark.createDataFrame(rows, "at timestamp, id int, n bigint").repartition(4), F.to_date("at"), ("at", "id"), {"n": Total()})
    total, want = 0, []
    for at, i, n in sorted(rows):
        total += n
        want.append((at, i, total))
    assert sorted((r["at"], r["id"], r["n"]) for r in got.collect()) == want
