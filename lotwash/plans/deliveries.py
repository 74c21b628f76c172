"""Figures of landed deliveries: the raw gate's running totals, and drift between files.

A delivery is a source file as it landed at one instant. Deliveries follow each other by
that instant, then by file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwash.config import CELL_COLUMNS, CRITICAL_CELLS, DEFAULT_THRESHOLDS, Thresholds
from lotwash.functions.parsing import has_four_digits, is_missing, parse_year, strip_whitespace
from lotwash.operators.quality import share
from lotwash.operators.running import Total, running_totals

DELIVERY = ("source_file", "landed_at")
ORDER = ("landed_at", "source_file")

MISSING_SHARES = ("make_missing", "model_missing", "year_missing", "price_missing", "mileage_missing")
_COUNTS = ("rows", *MISSING_SHARES, "year_coverage")

#: Size of the distinct-key sketches: 2 ** 15 slots estimate within about 0.6%.
SKETCH_LOG2 = 15


def _soft_key() -> Column:
    """A hash of make, model and year in which a missing value differs from every other."""
    make, model, year = F.col("make_cell"), F.col("model_cell"), parse_year("year_cell")
    return F.xxhash64(make.isNull(), make, model.isNull(), model, year.isNull(), year)


def delivery_counts(landed: DataFrame) -> DataFrame:
    """Per delivery the raw gate's counts, and a sketch of its distinct makes, models and years.

    Counts of parts of a delivery can be added up, and the sketches joined.
    """
    return landed.groupBy(*DELIVERY).agg(
        F.count("*").alias("rows"), *[F.count_if(is_missing(c)).alias(n) for c, n in zip(CRITICAL_CELLS, MISSING_SHARES)],
        F.count_if(has_four_digits("year_cell")).alias("year_coverage"), F.hll_sketch_agg(_soft_key(), SKETCH_LOG2).alias("keys"))


def with_verdict(outcomes: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Adds whether the raw gate passes the rows that the figures stand for."""
    bad = (F.col("rows") < th.min_rows) | (F.col("year_coverage") < th.min_year_coverage)
    for name in MISSING_SHARES:
        bad = bad | (F.col(name) > th.max_missing_share)
    return outcomes.withColumn("verdict", F.when(bad, "fail").otherwise("pass"))


def running_outcomes(counts: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The raw gate's figures and verdict over all rows up to each delivery.

    distinct_keys is estimated from the joined sketches; everything else is exact.
    """
    whole = counts.groupBy(*DELIVERY).agg(*[F.sum(n).alias(n) for n in _COUNTS], F.hll_union_agg("keys").alias("keys"))
    totals = {n: Total() for n in _COUNTS} | {"keys": Total(F.hll_union_agg, F.hll_union)}
    running = running_totals(whole, F.to_date("landed_at"), ORDER, totals)
    shares = [share(F.col(n), F.col("rows")).alias(n) for n in (*MISSING_SHARES, "year_coverage")]
    found = running.select(*DELIVERY, "rows", *shares, F.hll_sketch_estimate("keys").cast("double").alias("distinct_keys"))
    return with_verdict(found, th)


# ---------------------------------------------------------------------------
# Drift: how far the form of a file's cells differs from that of the files before it.
# ---------------------------------------------------------------------------

#: Files that a file is compared with, the limit of drift, and the fewest rows that count.
EARLIER_FILES = 20
DRIFT_LIMIT = 0.3
MIN_FILE_ROWS = 100
#: Files handled together; each block also gets the files just before it.
FILE_BLOCK = 1000


def cell_shape(cell: Column | str) -> Column:
    """The form of a cell: digits as '9', every run of letters as 'a', no surrounding white space."""
    digits = F.regexp_replace(strip_whitespace(cell), r"\p{Nd}", "9")
    return F.regexp_replace(digits, r"\p{L}+", "a")


def delivery_drift(landed: DataFrame, limit: float = DRIFT_LIMIT, min_rows: int = MIN_FILE_ROWS) -> DataFrame:
    """(source_file, column_name, landed_at, rows, drift, flagged) per file and cell column.

    drift is half the sum of differences between the shares that the forms of cells have in
    the file and in the files before it. That is one less the sum of the smaller shares, for
    which only forms that occur in the file itself matter. Only a file's first delivery counts.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), cell_shape(c).alias("shape")) for c in CELL_COLUMNS])
    shapes = landed.select(*DELIVERY, F.inline(cells)).groupBy(*DELIVERY, "column_name", "shape").agg(F.count("*").alias("n"))
    files = (shapes.where(F.col("column_name") == CELL_COLUMNS[0]).groupBy("source_file", "landed_at").agg(F.sum("n").alias("rows"))
             .groupBy("source_file").agg(F.min(F.struct("landed_at", "rows")).alias("first")).select("source_file", "first.*"))
    files = running_totals(files.withColumn("place", F.lit(1)), F.to_date("landed_at"), ORDER, {"place": Total()})
    blocks = F.sequence(F.floor(F.col("place") / FILE_BLOCK), F.floor((F.col("place") + EARLIER_FILES) / FILE_BLOCK))
    own = F.col("block") == F.floor(F.col("place") / FILE_BLOCK)
    near = lambda *keys: Window.partitionBy("block", *keys).orderBy("place").rangeBetween(-EARLIER_FILES, -1)
    placed = files.select("*", F.explode(blocks).alias("block")).withColumn("rows_before", F.sum("rows").over(near()))
    counted = (shapes.join(placed, list(DELIVERY))
               .withColumn("n_before", F.coalesce(F.sum("n").over(near("column_name", "shape")), F.lit(0))).where(own))
    alike = F.sum(F.least(F.col("n") / F.col("rows"), F.col("n_before") / F.col("rows_before")))
    drift = F.when(F.col("rows_before").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("alike"))))
    return (counted.groupBy("source_file", "column_name", "landed_at", "rows", "rows_before").agg(alike.alias("alike"))
            .select("source_file", "column_name", "landed_at", "rows", drift.alias("drift"))
            .withColumn("flagged", F.coalesce((F.col("drift") > limit) & (F.col("rows") >= min_rows), F.lit(False))))
