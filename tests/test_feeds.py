"""Dropped CSV files as raw lines (file contents made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from lotwash.plans.feeds import failing_files, file_reports, typed_records
from lotwash.sources import feeds

STANDARD = "Car Make,model_NAME,YEAR ,price($),Mileage(km) ,colour/Color, fuel_Type,No. of Owners"
T0 = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def lines_df(spark, files):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((path, i, T0, line))
    return spark.createDataFrame(rows, "file_path string, line_no bigint, landed_at timestamp, line string")


def sample(spark):
    good = [STANDARD] + ["Toyota,Camry,2015,$45000,100 km,red,gas,2"] * 120
    reordered = (["model_NAME,Car Make,YEAR ,price($),Mileage(km) ,colour/Color, fuel_Type,No. of Owners,Dealer Notes"]
                 + ['Civic,Honda,2012,"12,000",5,blue,gas,1,"call ""Bob"""'] * 110)
    odd = ["﻿Car Make,model_NAME,YEAR,price($),price($)", "VW,Golf,15,1,2", "", "VW,Golf", STANDARD,
           "VW,Golf,2015,1,3,extra,fields,here,too"]
    only_header = [STANDARD]
    return lines_df(spark, {"a.csv": good, "b.csv": reordered, "c.csv": odd, "d.csv": only_header})


def test_csv_header(spark):
    rows = feeds.csv_header(sample(spark)).filter(F.col("file_path") == "c.csv").orderBy("position").collect()
    assert [r["header_name"] for r in rows] == ["﻿Car Make", "model_NAME", "YEAR", "price($)", "price($)"]
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]
    assert feeds.csv_header(sample(spark)).select("file_path").distinct().count() == 4


def test_csv_scan(spark):
    batch = feeds.FeedBatch.of(sample(spark))
    out = feeds.csv_scan(batch)
    c = {(r["line_no"], r["position"]): r for r in out.filter(F.col("file_path") == "c.csv").collect()}
    # Blank line 3 is skipped; the short line 4 has NULLs; the header repeated as data is a record.
    assert sorted({k[0] for k in c}) == [2, 4, 5, 6]
    assert c[(4, 3)]["value"] is None and c[(4, 1)]["value"] == "VW"
    assert c[(5, 1)]["value"] == "Car Make" and c[(5, 1)]["column_name"] == "﻿Car Make"
    assert max(k[1] for k in c) == 5
    b = out.filter((F.col("file_path") == "b.csv") & (F.col("line_no") == 2)).orderBy("position").collect()
    assert [r["value"] for r in b] == ["Civic", "Honda", "2012", "12,000", "5", "blue", "gas", "1", 'call "Bob"']
    assert out.filter(F.col("file_path") == "d.csv").count() == 0


def test_typed_records_by_header_name(spark):
    batch = feeds.FeedBatch.of(sample(spark))
    b = typed_records(batch).filter(F.col("file_path") == "b.csv").first()
    assert (b["car_make"], b["model_name"], b["price_usd"], b["num_owners"]) == ("Honda", "Civic", 12000.0, 1)
    c = {r["line_no"]: r for r in typed_records(batch).filter(F.col("file_path") == "c.csv").collect()}
    # 'Car Make' hides behind a byte-order mark and 'YEAR ' is spelled 'YEAR': both absent.
    assert c[2]["car_make"] is None and c[2]["year"] is None and c[2]["model_name"] == "Golf"
    # The last 'price($)' position wins.
    assert c[2]["price_usd"] == 2.0


def test_file_reports(spark):
    batch = feeds.FeedBatch.of(sample(spark))
    rep = {(r["file_path"], r["position"]): r for r in file_reports(batch).collect()}
    assert len(rep) == 4 * 16
    assert all(rep[("a.csv", p)]["status"] == "pass" for p in range(1, 17))
    assert all(rep[("b.csv", p)]["status"] == "pass" for p in range(1, 17))
    assert rep[("c.csv", 10)]["observed"] == 1.0 and rep[("c.csv", 10)]["status"] == "fail"
    assert rep[("c.csv", 2)]["observed"] == 0.0
    assert rep[("c.csv", 1)]["observed"] == 4.0
    assert rep[("d.csv", 1)]["observed"] == 0.0
    assert all(rep[("d.csv", p)]["observed"] is None and rep[("d.csv", p)]["status"] == "fail"
               for p in range(11, 17))
    failing = {
        r["file_path"]: [c["check_name"] + (f" on '{c['column_name']}'" if c["column_name"] else "") for c in r["failed_checks"]]
        for r in failing_files(batch, file_reports(batch)).collect()}
    assert set(failing) == {"c.csv", "d.csv"}
    assert failing["d.csv"][0] == "check_min_rows"


def test_broadcast_only_within_bound(spark):
    lines = sample(spark)
    small = feeds.FeedBatch.of(lines)
    assert "BroadcastHashJoin" in small.records_with_header()._jdf.queryExecution().executedPlan().toString() or \
        "Broadcast" in small.records_with_header()._jdf.queryExecution().toString()
    big = feeds.FeedBatch.of(lines, broadcast_rows=1)
    assert "ResolvedHint (strategy=broadcast)" not in big.records_with_header()._jdf.queryExecution().toString()


def test_lines_from_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Two dropped files made up for the test, one with Windows line ends and a blank line.
    (inbox / "x.csv").write_text(STANDARD + "\nToyota,Camry,2015,1,2,red,gas,1\n\nVW,Golf,2016,3,4,blue,EV,2\n",
                                 encoding="utf-8")
    (inbox / "y.csv").write_bytes((STANDARD + "\r\nFord,F-150,2010,5,6,red,gas,3\r\n").encode("utf-8"))
    lines = feeds.lines_from_files(spark, str(inbox))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_path"].rsplit("/", 1)[-1], []).append((r["line_no"], r["line"]))
    x = sorted(by_file["x.csv"])
    assert x[0] == (1, STANDARD)
    assert [t for _, t in x] == [STANDARD, "Toyota,Camry,2015,1,2,red,gas,1", "", "VW,Golf,2016,3,4,blue,EV,2"]
    assert len({n for n, _ in x}) == 4
    assert [t for _, t in sorted(by_file["y.csv"])] == [STANDARD, "Ford,F-150,2010,5,6,red,gas,3"]
    rep = file_reports(feeds.FeedBatch.of(lines))
    assert rep.filter(F.col("position") == 1).select("observed").collect()[0][0] in (1.0, 2.0)


def test_lines_from_files_across_splits(spark, tmp_path):
    inbox = tmp_path / "split"
    inbox.mkdir()
    # A feed file made up for the test, long enough to be cut into many splits.
    body = [f"Make{i},Model{i},{1990 + i % 30},{1000 + i},{i * 10},red,gas,{i % 5}" for i in range(400)]
    (inbox / "big.csv").write_text("\n".join([STANDARD] + body) + "\n", encoding="utf-8")
    (inbox / "small.csv").write_text(STANDARD + "\nVW,Golf,2016,3,4,blue,EV,2\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = feeds.lines_from_files(spark, str(inbox))
        assert lines.rdd.getNumPartitions() > 4
        rows = [(r["file_path"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    big = sorted((n, t) for f, n, t in rows if f == "big.csv")
    assert big[0] == (1, STANDARD)
    assert [t for _, t in big] == [STANDARD] + body
    assert len({n for n, _ in big}) == len(big)
    assert sorted(t for f, _, t in rows if f == "small.csv") == sorted([STANDARD, "VW,Golf,2016,3,4,blue,EV,2"])
