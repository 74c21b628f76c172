"""split_fields agrees with Python's csv module on any well-formed line."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwash.functions import split_fields

# Cell text drawn from characters that matter to CSV, plus letters and non-ASCII ones.
cells = st.text(alphabet=st.sampled_from(list('ab ,"\t é中1$.-')), max_size=12)
rows = st.lists(st.lists(cells, min_size=1, max_size=6), min_size=1, max_size=40)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=15, deadline=None)
@given(rows)
def test_split_fields_matches_csv_module(spark, batch):
    lines = [_line(fields) for fields in batch]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == next(csv.reader([line])), line
