"""Aggregates and the skew study, checked against brute force on small tables."""

import math

from pyspark.sql import functions as F

from lotwash.functions.draws import binomial, binomial_cdf, chance, uniform
from lotwash.operators import analytics as an

SCHEMA = "k bigint, car_make string, price_usd float, mileage_km float, year int"


def keyed(spark):
    # Listings made up for the test: keys A, A, A, B and one NULL make.
    rows = [(1, "A", 100.0, 10.0, 2010), (2, "A", 300.0, None, 2011), (3, "A", None, 30.0, 2010),
            (4, "B", 50.0, 5.0, 2012), (5, None, 70.0, 7.0, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_pair_count_and_empty(spark):
    assert an.pair_count(keyed(spark)).first()["pairs"] == 10
    assert an.pair_count(keyed(spark).limit(0)).first()["pairs"] == 0


def test_pair_count_equals_join(spark):
    df = keyed(spark)
    left = df.select("car_make")
    right = df.select(F.col("car_make").alias("make_r"))
    joined = left.join(right, left.car_make == right.make_r, "inner").count()
    assert joined == an.pair_count(df).first()["pairs"]


def test_summarize_makes(spark):
    got = {r["car_make"]: r for r in an.summarize_makes(keyed(spark)).collect()}
    assert set(got) == {"A", "B", None}
    assert got["A"]["total_listings"] == 3 and got["A"]["avg_price"] == 200.0
    assert got["A"]["total_mileage"] == 40.0 and got["A"]["max_mileage"] == 30.0
    assert math.isclose(got["A"]["price_stddev"], math.sqrt(20000.0))
    assert got["B"]["price_stddev"] is None


def test_copies_of_a_table_in_one_piece_are_made_by_all_cores(spark):
    copies = an.replicate(spark.range(1000).coalesce(1), 3)
    tasks = copies.groupBy(F.spark_partition_id()).count().count()
    assert tasks >= spark.sparkContext.defaultParallelism
    assert {r["count"] for r in copies.groupBy("id").count().collect()} == {3} and copies.count() == 3000


def test_replicate(spark):
    df = keyed(spark)
    assert an.replicate(df, 0).count() == 0
    assert an.replicate(df, 1).count() == 5
    rep = an.replicate(df, 7)
    assert rep.count() == 35 and rep.columns == df.columns
    assert rep.groupBy("k").count().filter("count != 7").count() == 0


def test_binomial_table_and_draw(spark):
    lo, cdf = binomial_cdf(2000, 0.8)
    assert cdf[-1] == 1.0 and all(a <= b for a, b in zip(cdf, cdf[1:]))
    draws = spark.range(200000).select(binomial(uniform(7, "t", ["id"]), 2000, 0.8).alias("x"))
    stats = draws.agg(F.avg("x").alias("m"), F.var_samp("x").alias("v"), F.min("x"), F.max("x")).first()
    assert abs(stats["m"] - 1600) < 0.2
    assert abs(stats["v"] - 320) < 8
    assert binomial(F.lit(0.5), 0, 0.8) is not None
    edge = spark.range(3).select(binomial(F.lit(0.3), 10, 0.0).alias("a"), binomial(F.lit(0.3), 10, 1.0).alias("b"))
    assert [tuple(r) for r in edge.collect()] == [(0, 10)] * 3


def _brute_force(df, copies, p, seed):
    numbered = an.replicate_numbered(df, copies)
    hot = chance(seed, "brute", ["k", "copy_id"], p)
    skewed = numbered.withColumn("car_make", F.when(hot, F.lit("Toyota")).otherwise(F.col("car_make")))
    return {r["car_make"]: r for r in an.summarize_makes(skewed).collect()}


def test_weighted_skew_matches_brute_force(spark):
    rows = [(i, ["A", "B", "Toyota", None][i % 4], float(1000 + 37 * i), float(10 * i), 2000 + i % 5)
            for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    copies, p = 2000, 0.8
    parts = an.weighted_skew_parts(df, ["k"], copies, "Toyota", p, 42)
    fast = {r["car_make"]: r for r in an.summarize_weighted_makes(parts).collect()}
    slow = _brute_force(df, copies, p, 42)
    assert set(fast) == set(slow)
    assert sum(r["total_listings"] for r in fast.values()) == copies * 400
    for make in fast:
        f, s = fast[make], slow[make]
        assert abs(f["total_listings"] - s["total_listings"]) < 0.02 * s["total_listings"]
        assert abs(f["avg_price"] - s["avg_price"]) < 0.02 * s["avg_price"]
        assert abs(f["price_stddev"] - s["price_stddev"]) < 0.05 * s["price_stddev"]
        assert f["max_mileage"] <= 3990.0 and f["min_price"] >= 1000.0
    # A weight-one part summarizes exactly like the plain summary.
    ones = df.withColumn("weight", F.lit(1))
    exact = {r["car_make"]: r for r in an.summarize_weighted_makes(ones).collect()}
    plain = {r["car_make"]: r for r in an.summarize_makes(df).collect()}
    for make in plain:
        for col in ("total_listings", "avg_price", "total_mileage", "max_mileage", "min_price"):
            assert math.isclose(exact[make][col], plain[make][col], rel_tol=1e-12)
        assert math.isclose(exact[make]["price_stddev"], plain[make]["price_stddev"], rel_tol=1e-9)


def test_sort_by_count(spark):
    df = spark.createDataFrame([("a", 1, 5), ("b", 2, 9), ("c", 3, 7)], "car_make string, year int, cnt bigint")
    assert [r["cnt"] for r in an.sort_by_count(df, "cnt", ("car_make", "year")).collect()] == [9, 7, 5]


def test_duplicate_groups_null_equal(spark):
    df = spark.createDataFrame([("Ford", None, 2010), ("Ford", None, 2010), ("Ford", "X", 2010)],
                               "car_make string, model_name string, year int")
    got = an.duplicate_groups(df, ["car_make", "model_name", "year"]).collect()
    assert [(r["car_make"], r["model_name"], r["rows"]) for r in got] == [("Ford", None, 2)]
