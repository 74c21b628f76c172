"""Jobs over listing_rows: raw cells of landed CSV files, one row per data line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.config import CELL_COLUMNS, CELL_TO_TYPED, CRITICAL_CELLS, CRITICAL_HEADERS, RAW_HEADERS
from lotwash.functions.parsing import is_missing, parse_count, parse_number, parse_year
from lotwash.jobs import duck
from lotwash.jobs.params import AS_OF_YEAR, PAGE_ROWS, RUN_TS, SCHEDULE_CUTOFF, SEED
from lotwash.operators import analytics as an
from lotwash.operators import noise
from lotwash.operators import quality as q
from lotwash.operators.rows import keep_since, rename_columns
from lotwash.plans import deliveries, names
from lotwash.plans.feeds import delivery_outcomes
from lotwash.plans.listings import LANDED_KEYS, clean, curate, curated_columns, draw_keys
from lotwash.plans.listings import skewed_make_years, skewed_pair_count
from lotwash.plans.recovery import meant_values
from lotwash.plans.upkeep import standard_spellings
from lotwash.sources.files import read_table

LANDED = "listing_rows"
KEYS = list(LANDED_KEYS)


def skew_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that a make self-join over the skewed copies of all landed rows would give."""
    return skewed_pair_count(_landed(spark, data_dir))


def skewed_make_year_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make and year groups of the skewed copies of all landed rows, largest first."""
    return skewed_make_years(_landed(spark, data_dir))


def make_year_groups_after_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many make and year groups the skewed copies of all landed rows form."""
    return skewed_make_years(_landed(spark, data_dir)).agg(F.count(F.lit(1)).alias("make_year_groups"))


def make_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every make as spelt in the landed rows, with the standard spelling to group it by."""
    return standard_spellings(_landed(spark, data_dir), "make_cell").toDF("car_make", "standard_make", "rows")


def values_by_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, price, mileage and owners of every landed row as the dealer meant them."""
    return _landed(spark, data_dir).select(*KEYS, *[c.alias(n) for n, c in meant_values(AS_OF_YEAR).items()])


def misspelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes and models that are probably typing errors of a far more common name."""
    return names.misspelled_names(_landed(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the form of each file's cells differs from the 20 files before it."""
    return deliveries.delivery_drift(_landed(spark, data_dir))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED)


def check_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails under 100 landed rows, repeats counted."""
    stats = _landed(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))
    return q.without_position(q.report(stats, [q.min_rows_check(F.col("rows"))]))


def check_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in each critical raw column; fails above one half."""
    rep = q.raw_gate(_landed(spark, data_dir))
    return q.without_position(rep.filter(F.col("check_name") == "check_missing_rate"))


def check_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of year cells holding four digits; fails below one half."""
    df = _landed(spark, data_dir)
    stats = q.raw_cell_stats(df)
    chk = q.Check("check_pattern_coverage", CRITICAL_HEADERS[2], q.share(F.col("coverage"), F.col("rows")),
                  q.DEFAULT_THRESHOLDS.min_year_coverage, q.FAIL_BELOW)
    return q.without_position(q.report(stats, [chk]))


def raw_listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen-check raw gate over all landed rows as an ordered report."""
    return q.raw_gate(_landed(spark, data_dir))


def rename_landed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows under the project's column names, values untouched."""
    return rename_columns(_landed(spark, data_dir), CELL_TO_TYPED)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows typed: renamed, year, price, mileage and owners parsed; all kept."""
    return clean(_landed(spark, data_dir))


def curated(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    cur = curate(clean(_landed(spark, data_dir)), AS_OF_YEAR, RUN_TS, cutoff)
    return cur.select(*curated_columns())


def curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows typed and curated for the run's year and instant, no cutoff."""
    return curated(spark, data_dir)


def cutoff_by_audit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows whose audit time is at or after the schedule's cutoff date."""
    return keep_since(curated(spark, data_dir), SCHEDULE_CUTOFF, "audit_timestamp")


def cutoff_by_listing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows listed on or after the schedule's cutoff date."""
    return keep_since(curated(spark, data_dir), SCHEDULE_CUTOFF, "listing_date")


def usable_price_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """What usable listings cost per make spelling: curated rows summarized per make."""
    return an.summarize_makes(curated(spark, data_dir))


def missing_marker_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed row, which critical cells count as missing to the raw checks."""
    names = ["make_missing", "model_missing", "year_missing", "price_missing", "mileage_missing"]
    return _landed(spark, data_dir).select(
        *KEYS, *[is_missing(c).alias(n) for c, n in zip(CRITICAL_CELLS, names)])


def _parsed(spark, data_dir, cell, fn, name):
    return _landed(spark, data_dir).select(*KEYS, F.col(cell).alias("raw"), fn(cell).alias(name))


def parse_year_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model year read from each raw year cell."""
    return _parsed(spark, data_dir, "year_cell", parse_year, "year")


def parse_price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price read from each raw price cell."""
    return _parsed(spark, data_dir, "price_cell", parse_number, "price_usd")


def parse_mileage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometer read from each raw mileage cell; units dropped."""
    return _parsed(spark, data_dir, "mileage_cell", parse_number, "mileage_km")


def parse_owner_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of previous owners read from each raw owners cell."""
    return _parsed(spark, data_dir, "owners_cell", parse_count, "num_owners")


def _summary_input(spark, data_dir):
    return _landed(spark, data_dir).select(
        F.col("make_cell").alias("car_make"),
        parse_year("year_cell").alias("year"),
        parse_number("price_cell").alias("price_usd"),
        parse_number("mileage_cell").alias("mileage_km"),
    )


def make_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make spelling over all landed rows: count, price mean, spread and minimum,
    mileage total and maximum."""
    return an.summarize_makes(_summary_input(spark, data_dir))


def make_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean price per make and model year over all landed rows."""
    return an.summarize_make_years(_summary_input(spark, data_dir))


def make_year_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make and year groups, most listings first."""
    return an.sort_by_count(make_year_summary(spark, data_dir), "cnt", ("car_make", "year"))


def duplicate_key_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and an estimate (about 1% standard error) of the distinct
    (make, model, parsed year) keys, in one pass without a shuffle of the keys."""
    df = _landed(spark, data_dir)
    key = F.struct(F.col("make_cell"), F.col("model_cell"), parse_year("year_cell"))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.approx_count_distinct(key, 0.01).cast("double").alias("distinct_keys"))


def unparsed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing raw year, price, mileage and owner values that fail to parse, with
    their number of occurrences."""
    df = _landed(spark, data_dir)
    parsers = [("year_cell", parse_year), ("price_cell", parse_number),
               ("mileage_cell", parse_number), ("owners_cell", parse_count)]
    parts = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 (~is_missing(c) & fn(c).isNull()).alias("failed"))
        for c, fn in parsers
    ])
    cells = df.select(F.inline(parts)).filter(F.col("failed"))
    return cells.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def listing_sample_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page of 50,000 landed rows with parsed year, price and mileage."""
    df = _landed(spark, data_dir)
    parsed = df.select(*KEYS, "make_cell", "model_cell",
                       parse_year("year_cell").alias("year"),
                       parse_number("price_cell").alias("price_usd"),
                       parse_number("mileage_cell").alias("mileage_km"),
                       "colour_cell", "fuel_cell", "owners_cell")
    return an.limit_rows(parsed, PAGE_ROWS)


def per_file_gate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gate figures and verdict of each landed delivery on its own."""
    return delivery_outcomes(_landed(spark, data_dir))


def misplace_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 2% of raw mileage cells overwritten by a dollar amount."""
    df = _landed(spark, data_dir)
    out = noise.misplace_values(df, list(draw_keys(df).values()), "mileage_cell", 0.02, 5000, 80000, SEED)
    return out.select(*KEYS, F.col("mileage_cell").alias("mileage"))


def pad_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 5% of non-empty raw cells padded with two spaces on each side."""
    df = _landed(spark, data_dir)
    out = noise.pad_whitespace(df, list(draw_keys(df).values()), CELL_COLUMNS, 0.05, "  ", SEED)
    return out.select(*KEYS, *CELL_COLUMNS)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named listing_rows) stating what the jobs above
# return, for tests.
# ---------------------------------------------------------------------------

_CELL_HEADERS = list(zip(CRITICAL_CELLS, CRITICAL_HEADERS))

_RAW_COUNTS = f"""(SELECT count(*) AS rows,
    {", ".join(f"count(*) FILTER (WHERE {duck.is_missing(c)}) AS m_{c}" for c in CRITICAL_CELLS)},
    count(*) FILTER (WHERE {duck.has_four_digits('year_cell')}) AS cov
  FROM listing_rows) s"""

CHECK_MIN_ROWS_SQL = duck.report_row(None, "check_min_rows", None, "rows", 100,
                                     duck.status_below("rows", 100), _RAW_COUNTS)

CHECK_MISSING_RATE_SQL = "\nUNION ALL\n".join(
    duck.report_row(None, "check_missing_rate", h, duck.share(f"m_{c}", "rows"), 0.5,
                    duck.status_above(duck.share(f"m_{c}", "rows"), 0.5), _RAW_COUNTS)
    for c, h in _CELL_HEADERS)

CHECK_PATTERN_COVERAGE_SQL = duck.report_row(
    None, "check_pattern_coverage", "YEAR ", duck.share("cov", "rows"), 0.5,
    duck.status_below(duck.share("cov", "rows"), 0.5), _RAW_COUNTS)

RAW_LISTING_VALIDATION_SQL = "\nUNION ALL\n".join(
    [duck.report_row(1, "check_min_rows", None, "rows", 100, duck.status_below("rows", 100), _RAW_COUNTS)]
    + [duck.report_row(2 + i, "check_required_columns", h, "1", 1, "'pass'", _RAW_COUNTS)
       for i, h in enumerate(RAW_HEADERS)]
    + [duck.report_row(10, "check_duplicate_headers", None, "0", 0, "'pass'", _RAW_COUNTS)]
    + [duck.report_row(11 + i, "check_missing_rate", h, duck.share(f"m_{c}", "rows"), 0.5,
                       duck.status_above(duck.share(f"m_{c}", "rows"), 0.5), _RAW_COUNTS)
       for i, (c, h) in enumerate(_CELL_HEADERS)]
    + [duck.report_row(16, "check_pattern_coverage", "YEAR ", duck.share("cov", "rows"), 0.5,
                       duck.status_below(duck.share("cov", "rows"), 0.5), _RAW_COUNTS)])

RENAME_COLUMNS_SQL = """SELECT source_file, line_no, landed_at, make_cell AS car_make,
    model_cell AS model_name, year_cell AS year, price_cell AS price_usd,
    mileage_cell AS mileage_km, colour_cell AS color, fuel_cell AS fuel_type,
    owners_cell AS num_owners FROM listing_rows"""

CLEAN_LISTINGS_SQL = duck.CLEAN_LISTINGS

CURATE_LISTINGS_SQL = duck.CURATE_LISTINGS

CUTOFF_BY_AUDIT_TIME_SQL = (f"SELECT * FROM ({duck.CURATE_LISTINGS}) c "
                            "WHERE audit_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'")

CUTOFF_BY_LISTING_DATE_SQL = (f"SELECT * FROM ({duck.CURATE_LISTINGS}) c "
                              "WHERE listing_date >= DATE '2020-01-01'")

_MAKE_SUMMARY_OVER = """SELECT car_make, count(*) AS total_listings, avg(price_usd) AS avg_price,
    sum(CAST(mileage_km AS DOUBLE)) AS total_mileage, stddev_samp(price_usd) AS price_stddev,
    max(mileage_km) AS max_mileage, min(price_usd) AS min_price FROM ({rows}) r GROUP BY car_make"""

USABLE_PRICE_BY_MAKE_SQL = _MAKE_SUMMARY_OVER.format(rows=duck.CURATE_LISTINGS)

MISSING_MARKER_FLAGS_SQL = f"""SELECT source_file, line_no, landed_at,
    {duck.is_missing('make_cell')} AS make_missing, {duck.is_missing('model_cell')} AS model_missing,
    {duck.is_missing('year_cell')} AS year_missing, {duck.is_missing('price_cell')} AS price_missing,
    {duck.is_missing('mileage_cell')} AS mileage_missing FROM listing_rows"""

PARSE_YEAR_SQL = (f"SELECT source_file, line_no, landed_at, year_cell AS raw, "
                  f"{duck.parse_year('year_cell')} AS year FROM listing_rows")
PARSE_PRICE_SQL = (f"SELECT source_file, line_no, landed_at, price_cell AS raw, "
                   f"{duck.parse_number('price_cell')} AS price_usd FROM listing_rows")
PARSE_MILEAGE_SQL = (f"SELECT source_file, line_no, landed_at, mileage_cell AS raw, "
                     f"{duck.parse_number('mileage_cell')} AS mileage_km FROM listing_rows")
PARSE_OWNERS_SQL = (f"SELECT source_file, line_no, landed_at, owners_cell AS raw, "
                    f"{duck.parse_count('owners_cell')} AS num_owners FROM listing_rows")

_SUMMARY_INPUT = f"""SELECT make_cell AS car_make, {duck.parse_year('year_cell')} AS year,
    {duck.parse_number('price_cell')} AS price_usd, {duck.parse_number('mileage_cell')} AS mileage_km
    FROM listing_rows"""

MAKE_SUMMARY_SQL = _MAKE_SUMMARY_OVER.format(rows=_SUMMARY_INPUT)

MAKE_YEAR_SUMMARY_SQL = f"""SELECT car_make, year, count(*) AS cnt, avg(price_usd) AS avg_price
    FROM ({_SUMMARY_INPUT}) r GROUP BY car_make, year"""

MAKE_YEAR_BY_COUNT_SQL = MAKE_YEAR_SUMMARY_SQL + " ORDER BY cnt DESC"

UNPARSED_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT {duck.q(c)} AS column_name, {c} AS raw_value, count(*) AS rows FROM listing_rows
    WHERE NOT {duck.is_missing(c)} AND {parse(c)} IS NULL GROUP BY {c}"""
    for c, parse in [("year_cell", duck.parse_year), ("price_cell", duck.parse_number),
                     ("mileage_cell", duck.parse_number), ("owners_cell", duck.parse_count)])

PER_FILE_GATE_OUTCOMES_SQL = f"""
WITH s AS (
  SELECT source_file, landed_at, count(*) AS rows,
    {", ".join(f"{duck.share(f'count(*) FILTER (WHERE {duck.is_missing(c)})', 'count(*)')} AS {n}"
               for c, n in zip(CRITICAL_CELLS, ["make_missing", "model_missing", "year_missing",
                                                "price_missing", "mileage_missing"]))},
    {duck.share(f"count(*) FILTER (WHERE {duck.has_four_digits('year_cell')})", "count(*)")} AS year_coverage
  FROM listing_rows GROUP BY source_file, landed_at)
SELECT *, CASE WHEN rows < 100 OR year_coverage < 0.5 OR make_missing > 0.5 OR model_missing > 0.5
  OR year_missing > 0.5 OR price_missing > 0.5 OR mileage_missing > 0.5 THEN 'fail' ELSE 'pass' END
  AS verdict FROM s"""
