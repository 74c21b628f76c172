"""The parsers agree with plain-Python statements of their rules on random cells."""

import re
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwash.config import MISSING_TOKENS, WHITESPACE_CHARS
from lotwash.functions import is_missing, parse_count, parse_number, parse_year

# Cells from digits, letters of the missing markers, punctuation, every white-space
# character and full-width digits.
ALPHABET = list("0123456789nNaAuUlLkKoOwW/#-.$, ") + list(WHITESPACE_CHARS) + list("０１２")
cells = st.one_of(st.none(), st.text(alphabet=st.sampled_from(ALPHABET), max_size=14))
batches = st.lists(cells, min_size=1, max_size=60)


def year_rule(s):
    m = None if s is None else re.search(r"[0-9]{4}", s, re.ASCII)
    return int(m.group(0)) if m else None


def count_rule(s):
    m = None if s is None else re.search(r"[0-9]+", s, re.ASCII)
    return int(m.group(0)) if m and int(m.group(0)) <= 2**31 - 1 else None


def number_rule(s):
    kept = None if s is None else re.sub(r"[^0-9.]", "", s)
    try:
        return struct.unpack("f", struct.pack("f", float(kept)))[0] if kept else None
    except ValueError:
        return None


def missing_rule(s):
    return s is None or s.strip().lower() in MISSING_TOKENS


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    return {r["i"]: r["x"] for r in df.select("i", fn(F.col("c")).alias("x")).collect()}


@settings(max_examples=10, deadline=None)
@given(batches)
def test_rules(spark, values):
    years = _apply(spark, values, parse_year)
    counts = _apply(spark, values, parse_count)
    missing = _apply(spark, values, is_missing)
    numbers = _apply(spark, values, parse_number)
    for i, v in enumerate(values):
        assert numbers[i] == number_rule(v), repr(v)
        assert years[i] == year_rule(v), repr(v)
        assert counts[i] == count_rule(v), repr(v)
        assert missing[i] == missing_rule(v), repr(v)
