"""Column parsers and derived values on hand-written cells (made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwash.functions import (
    first_of_january,
    has_four_digits,
    is_missing,
    linear_features,
    lowercase,
    parse_count,
    parse_number,
    parse_year,
    per_year,
    split_fields,
)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_parse_year(spark, ansi):
    cells = ["2015", "2015.0", "2015 model", "  2015  ", "201599", "MY2015", "2015/16", "c. 2010s", "0999",
             "15", "'15", "twenty ten", "N/A", None, "２０１５", ""]
    assert _one_col(spark, cells, parse_year) == [2015, 2015, 2015, 2015, 2015, 2015, 2015, 2010, 999,
                                                 None, None, None, None, None, None, None]


def test_parse_price(spark, ansi):
    cells = ["$45,500", "45500.00", "45500 USD", "USD 45,500", "45k", "45.5k", "-500", "negotiable", "-", ".",
             "1.2.3", "45500.5.0", None, "0"]
    assert _one_col(spark, cells, parse_number) == [45500.0, 45500.0, 45500.0, 45500.0, 45.0, 45.5, 500.0,
                                                   None, None, None, None, None, None, 0.0]


def test_parse_mileage(spark, ansi):
    cells = ["100,000", "100000KM", "62150.4 miles", "$12000", "unknown", "100k km", "100 000"]
    got = _one_col(spark, cells, parse_number)
    assert got == [100000.0, 100000.0, 62150.3984375, 12000.0, None, 100.0, 100000.0]


def test_parse_owners(spark, ansi):
    cells = ["2", "2.0", "2nd", "2 owners", " 2 ", "3+", "007", "two", "first owner", "N/A", "99999999999", None]
    assert _one_col(spark, cells, parse_count) == [2, 2, 2, 2, 2, 3, 7, None, None, None, None, None]


def test_is_missing(spark):
    missing = [None, "", " N/A ", "None", "Unknown", "-", "\t", "NULL", "#n/a", " na ", "　null"]
    present = ["?", "negotiable", "0", "N A", "Toyota", "n/a x"]
    assert _one_col(spark, missing, is_missing) == [True] * len(missing)
    assert _one_col(spark, present, is_missing) == [False] * len(present)


def test_has_four_digits(spark):
    cells = ["2015", "２０１５", "MY2015", "15", None, "'15", "20 15"]
    assert _one_col(spark, cells, has_four_digits) == [True, True, True, False, False, False, False]


def test_lowercase_keeps_padding(spark):
    assert _one_col(spark, ["RED", "  Blue  ", "N/A", None, "Grey"], lowercase) == ["red", "  blue  ", "n/a",
                                                                                    None, "grey"]


def test_per_year(spark, ansi):
    df = spark.createDataFrame([(100000.0, 2014), (100000.0, 2024), (100000.0, 2025), (None, 2010),
                                (5.0, None)], "m float, y int")
    got = [r[0] for r in df.select(per_year("m", "y", 2024)).collect()]
    assert got == [10000.0, None, -100000.0, None, None]


def test_first_of_january(spark):
    df = spark.createDataFrame([(2015,), (None,), (1975,), (0,)], "y int")
    got = [r[0] for r in df.select(first_of_january("y")).collect()]
    assert got == [dt.date(2015, 1, 1), None, dt.date(1975, 1, 1), None]


def test_linear_features(spark):
    df = spark.createDataFrame([(10.0, 5.0), (None, 5.0), (-2.0, 1.0)], "p float, m float")
    rows = df.select(*[c.alias(n) for n, c in linear_features("p", "m").items()]).collect()
    assert list(rows[0]) == [5.0, 15.0, 25.0, 35.0, 45.0]
    assert list(rows[1]) == [None] * 5
    assert list(rows[2]) == [1.0, -1.0, -3.0, -5.0, -7.0]


def test_split_fields(spark):
    lines = ["a,b", 'x,"q""r",,"1,5"', ",", "﻿Car Make, fuel_Type ,", '"  ""Sport""",z',
             "YEAR ,price($),price($)", '""', "a,b,c,d,e"]
    got = _one_col(spark, lines, split_fields)
    assert got == [["a", "b"], ["x", 'q"r', "", "1,5"], ["", ""], ["﻿Car Make", " fuel_Type ", ""],
                   ['  "Sport"', "z"], ["YEAR ", "price($)", "price($)"], [""], ["a", "b", "c", "d", "e"]]


def test_split_fields_long_line(spark):
    # A pasted description of many words inside one quoted field, made up for the test.
    words = " ".join(["word"] * 20000)
    line = f'Toyota,"{words}, more",2015'
    got = _one_col(spark, [line], split_fields)[0]
    assert got == ["Toyota", f"{words}, more", "2015"]
