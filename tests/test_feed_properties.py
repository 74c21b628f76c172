"""The per-file gate agrees with a plain-Python gate built on the csv module, on random
dropped files (all made up for the test)."""

import csv
import datetime as dt
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lotwash.config import MISSING_TOKENS, RAW_HEADERS
from lotwash.plans.feeds import file_reports
from lotwash.sources.feeds import FeedBatch

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
NAMES = list(RAW_HEADERS) + ["YEAR", "car make", "Dealer Notes", "﻿Car Make"]
CELL = st.sampled_from(["Toyota", " n/a ", "", "2015", "'15", "２０１５", "MY2019 model", "unknown", "-", "x,y",
                        'say "hi"', "45k", None])
header = st.lists(st.sampled_from(NAMES), min_size=1, max_size=10)
record = st.lists(CELL, min_size=0, max_size=11)
feed = st.tuples(header, st.lists(st.one_of(record, st.just("BLANK")), max_size=130))
files = st.lists(feed, min_size=1, max_size=4)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(["" if f is None else f for f in fields])
    return buf.getvalue()


def python_report(head, recs):
    names = next(csv.reader([_line(head)]))
    rows = [next(csv.reader([line])) for line in recs if line != ""]

    def value(row, name):
        pos = max((i for i, n in enumerate(names) if n == name), default=-1)
        return row[pos] if 0 <= pos < len(row) and row[pos] != "" else None

    n = len(rows)
    out = {1: float(n)}
    for i, name in enumerate(RAW_HEADERS):
        out[2 + i] = 1.0 if name in names else 0.0
    out[10] = float(sum(1 for x in set(names) if names.count(x) > 1))
    for i, name in enumerate(RAW_HEADERS[:5]):
        miss = sum(1 for r in rows if value(r, name) is None or value(r, name).strip().lower() in MISSING_TOKENS)
        out[11 + i] = miss / n if n else None
    cov = sum(1 for r in rows if value(r, "YEAR ") is not None and re.search(r"\d{4}", value(r, "YEAR ")))
    out[16] = cov / n if n else None
    return out


@settings(max_examples=8, deadline=None)
@given(files)
def test_file_reports_match_python(spark, drops):
    rows, expected = [], {}
    for k, (head, body) in enumerate(drops):
        path = f"inbox/f{k}.csv"
        lines = [_line(head)] + ["" if r == "BLANK" else _line(r) for r in body]
        rows += [(path, i + 1, T0, line) for i, line in enumerate(lines)]
        expected[path] = python_report(head, lines[1:])
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, landed_at timestamp, line string")
    got = {(r["file_path"], r["position"]): r["observed"] for r in file_reports(FeedBatch.of(df)).collect()}
    for path, checks in expected.items():
        for pos, want in checks.items():
            have = got[(path, pos)]
            assert (have is None and want is None) or abs(have - want) < 1e-12, (path, pos, have, want)
