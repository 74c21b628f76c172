"""Gate boundaries on small tables built here (rows made up for the test)."""

import pytest
from pyspark.sql import functions as F

from lotwash.config import CELL_COLUMNS
from lotwash.operators import quality as q

TYPED = "car_make string, model_name string, year int, price_usd float, mileage_km float"
CELLS = ", ".join(f"{c} string" for c in CELL_COLUMNS)


def typed_rows(spark, n, make="Ford", year=2010, price=1000.0, mileage=5.0, extra=()):
    rows = [(make, "F-150", year, price, mileage)] * n + list(extra)
    return spark.createDataFrame(rows, TYPED)


def cell_rows(spark, n, year="2015", make="Ford", extra=()):
    rows = [(make, "Camry", year, "45000", "100 km", "red", "gas", "1")] * n + list(extra)
    return spark.createDataFrame(rows, CELLS)


def by_name(rep):
    return {(r["check_name"], r["column_name"]): r for r in rep.collect()}


@pytest.mark.parametrize("n,status", [(100, "pass"), (99, "fail"), (0, "fail")])
def test_min_rows(spark, n, status):
    rep = by_name(q.typed_gate(typed_rows(spark, n), 2024))
    assert rep[("check_min_rows", None)]["status"] == status
    assert rep[("check_min_rows", None)]["observed"] == float(n)


@pytest.mark.parametrize("nulls,status", [(50, "pass"), (51, "fail")])
def test_null_rate_boundary(spark, nulls, status):
    df = typed_rows(spark, 100 - nulls, extra=[("Ford", "F-150", None, 1000.0, 5.0)] * nulls)
    rep = by_name(q.typed_gate(df, 2024))
    assert rep[("check_null_rate", "year")]["status"] == status
    assert rep[("check_null_rate", "year")]["observed"] == nulls / 100


def test_na_string_is_not_null(spark):
    df = typed_rows(spark, 100, make="N/A")
    assert by_name(q.typed_gate(df, 2024))[("check_null_rate", "car_make")]["observed"] == 0.0


@pytest.mark.parametrize("bad,status", [(10, "pass"), (11, "fail")])
def test_range_rate_boundary(spark, bad, status):
    extra = [("Ford", "F-150", 1989, 1000.0, 5.0)] * bad + [("Ford", "F-150", None, 1000.0, 5.0)] * 40
    df = typed_rows(spark, 100 - bad - 40, extra=extra)
    assert by_name(q.typed_gate(df, 2024))[("check_range_rate", "year")]["status"] == status


def test_non_negative(spark):
    ok = typed_rows(spark, 100, extra=[("Ford", "X", 2010, 0.0, 1.0), ("Ford", "X", 2010, None, 1.0)])
    assert by_name(q.typed_gate(ok, 2024))[("check_non_negative", "price_usd")]["status"] == "pass"
    bad = typed_rows(spark, 100, extra=[("Ford", "X", 2010, -1.0, 1.0)])
    row = by_name(q.typed_gate(bad, 2024))[("check_non_negative", "price_usd")]
    assert (row["status"], row["observed"]) == ("fail", 1.0)


def test_duplicate_keys_warn_only(spark):
    df = spark.createDataFrame([("Ford", None, 2010, 1.0, 1.0)] * 2, TYPED)
    row = by_name(q.typed_gate(df, 2024))[("check_duplicate_keys", None)]
    assert (row["observed"], row["status"]) == (1.0, "warn")


def test_typed_gate_order_and_absent_column(spark):
    df = typed_rows(spark, 120).drop("mileage_km")
    rep = sorted(q.typed_gate(df, 2024).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rep] == list(range(1, 15))
    assert rep[5]["column_name"] == "mileage_km" and rep[5]["status"] == "fail"
    assert rep[10]["observed"] is None and rep[10]["status"] == "fail"
    with pytest.raises(q.GateFailure, match="check 6 check_required_columns"):
        q.enforce(q.typed_gate(df, 2024))


def test_enforce_passes_clean_table(spark):
    df = typed_rows(spark, 150)
    assert q.gate(df, q.typed_gate(df, 2024)) is df


@pytest.mark.parametrize("missing,status", [(50, "pass"), (51, "fail")])
def test_missing_rate_boundary(spark, missing, status):
    extra = [(" n/a ", "Camry", "2015", "1", "1", "r", "g", "1")] * missing
    df = cell_rows(spark, 100 - missing, extra=extra)
    rep = by_name(q.raw_gate(df))
    assert rep[("check_missing_rate", "Car Make")]["status"] == status


@pytest.mark.parametrize("matching,status", [(50, "pass"), (49, "fail")])
def test_pattern_coverage_boundary(spark, matching, status):
    df = cell_rows(spark, matching, extra=[("Ford", "Camry", "'15", "1", "1", "r", "g", "1")] * (100 - matching))
    assert by_name(q.raw_gate(df))[("check_pattern_coverage", "YEAR ")]["status"] == status


def test_raw_gate_empty_input(spark):
    rep = sorted(q.raw_gate(cell_rows(spark, 0)).collect(), key=lambda r: r["position"])
    assert len(rep) == 16
    assert rep[0]["observed"] == 0.0 and rep[0]["status"] == "fail"
    assert all(r["observed"] is None and r["status"] == "fail" for r in rep[10:])
    with pytest.raises(q.GateFailure, match="check 1 check_min_rows"):
        q.enforce(q.raw_gate(cell_rows(spark, 0)))


def test_raw_gate_counts_absent_cell_as_missing(spark):
    df = cell_rows(spark, 120).drop("price_cell")
    rep = by_name(q.raw_gate(df))
    assert rep[("check_required_columns", "price($)")]["status"] == "fail"
    assert rep[("check_missing_rate", "price($)")]["observed"] == 1.0


def test_report_schema(spark):
    rep = q.raw_gate(cell_rows(spark, 5))
    assert [(f.name, f.dataType.simpleString()) for f in rep.schema.fields] == [
        ("position", "int"), ("check_name", "string"), ("column_name", "string"), ("observed", "double"),
        ("threshold", "double"), ("status", "string")]
    assert rep.filter(F.col("status").isNull()).count() == 0


def test_estimated_duplicate_keys_keep_the_outcome(spark):
    rows = [("Ford", f"M{i % 300}", 2000 + i % 7, 1000.0, 5.0) for i in range(5000)]
    df = spark.createDataFrame(rows, TYPED)
    exact = {r["position"]: r for r in q.typed_gate(df, 2024).collect()}
    approx = {r["position"]: r for r in q.typed_gate(df, 2024, exact_keys=False).collect()}
    assert [exact[p]["status"] for p in range(1, 15)] == [approx[p]["status"] for p in range(1, 15)]
    assert abs(exact[14]["observed"] - approx[14]["observed"]) <= 0.05 * exact[14]["observed"]
    plan = q.typed_gate(df, 2024, exact_keys=False)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
