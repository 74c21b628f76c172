"""Jobs over typed_listings: listings another feed has already typed, keyed by listing_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.config import CRITICAL_TYPED, DEFAULT_THRESHOLDS, SOFT_KEY, TYPED_COLUMNS, NoiseRates
from lotwash.functions.derive import first_of_january, linear_features, lowercase, per_year, run_instant
from lotwash.jobs import duck
from lotwash.jobs.params import AS_OF_YEAR, RUN_TS, SEED
from lotwash.operators import analytics as an
from lotwash.operators import noise
from lotwash.operators import quality as q
from lotwash.operators.rows import drop_incomplete, keep_between
from lotwash.plans import offers
from lotwash.plans.listings import curate
from lotwash.plans.synthetic import dirty_listing_cells
from lotwash.sources.files import random_dimension, read_table

TYPED = "typed_listings"
ID = "listing_id"
TYPED_ALL = (ID,) + TYPED_COLUMNS


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TYPED)


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of SQL NULL in each critical typed column; fails above one half."""
    df = _typed(spark, data_dir)
    stats = q.typed_counts(df, AS_OF_YEAR)
    return q.without_position(q.report(stats, q.null_rate_checks(set(df.columns))))


def check_range_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose model year lies outside 1990..run year; fails above a tenth."""
    stats = q.typed_counts(_typed(spark, data_dir), AS_OF_YEAR)
    return q.without_position(q.report(stats, [q.range_rate_check()]))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of negative asking prices; fails on any."""
    stats = q.typed_counts(_typed(spark, data_dir), AS_OF_YEAR)
    return q.without_position(q.report(stats, [q.non_negative_check()]))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows minus distinct (make, model, year) keys; warns, never fails."""
    stats = q.typed_counts(_typed(spark, data_dir), AS_OF_YEAR, with_distinct_keys=True)
    return q.without_position(q.report(stats, [q.duplicate_keys_check()]))


def typed_listing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen-check typed gate as an ordered report."""
    return q.typed_gate(_typed(spark, data_dir), AS_OF_YEAR, DEFAULT_THRESHOLDS)


def typed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts behind the typed gate, in one pass."""
    stats = q.typed_counts(_typed(spark, data_dir), AS_OF_YEAR)
    return stats.select(
        "total_rows",
        F.col("null_car_make").alias("null_make"),
        F.col("null_model_name").alias("null_model"),
        F.col("null_year").alias("null_year"),
        F.col("null_price_usd").alias("null_price"),
        F.col("null_mileage_km").alias("null_mileage"),
        "bad_years",
        "negative_prices",
    )


def curate_typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings curated with the landed rows' rules."""
    cur = curate(_typed(spark, data_dir), AS_OF_YEAR, RUN_TS, parsed=False)
    return cur.select(*TYPED_ALL, "total_miles_per_year", "audit_timestamp", "listing_date")


def lowercase_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour in lower case, nothing trimmed."""
    return _typed(spark, data_dir).select(ID, lowercase("color").alias("color"))


def distance_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mileage per year of age relative to the run's year."""
    return _typed(spark, data_dir).select(
        ID, per_year("mileage_km", "year", AS_OF_YEAR).alias("total_miles_per_year"))


def linear_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """derived_0..derived_4 = price * i + mileage."""
    feats = linear_features("price_usd", "mileage_km")
    return _typed(spark, data_dir).select(ID, *[c.alias(n) for n, c in feats.items()])


def listing_date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit time of the run and 1 January of the model year, for every listing."""
    return _typed(spark, data_dir).select(
        ID, run_instant(RUN_TS).alias("audit_timestamp"), first_of_january("year").alias("listing_date"))


def drop_incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose five critical columns are all non-NULL."""
    return drop_incomplete(_typed(spark, data_dir), CRITICAL_TYPED)


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a model year in 1990..run year."""
    return keep_between(_typed(spark, data_dir), "year", DEFAULT_THRESHOLDS.year_floor, AS_OF_YEAR)


def filter_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced 500..200,000 dollars."""
    th = DEFAULT_THRESHOLDS
    return keep_between(_typed(spark, data_dir), "price_usd", th.price_floor, th.price_ceiling)


def replicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing 2,000 times, as the skew study expands its input."""
    return an.replicate(_typed(spark, data_dir), 2000)


def random_dimension_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings paired with every row of the 100-row random dimension, whose columns are
    then dropped: each listing repeated once per dimension row."""
    dim = random_dimension(spark, 100, SEED)
    return an.replicate(_typed(spark, data_dir), dim.count())


def same_make_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the make self-join would give, counted from group sizes."""
    return an.pair_count(_typed(spark, data_dir), "car_make")


def price_outliers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking prices far outside the middle half of their model's prices."""
    return offers.price_outliers(_typed(spark, data_dir))


def same_car_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of listings that offer the same car again, price and mileage nearly unchanged."""
    return offers.same_car_groups(_typed(spark, data_dir))


def distinct_make_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (make, model, year) soft keys, NULL equal to NULL."""
    return _typed(spark, data_dir).select(*SOFT_KEY).distinct()


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft keys held by more than one listing, with how many."""
    return an.duplicate_groups(_typed(spark, data_dir), SOFT_KEY)


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values replaced by missing markers at each column's rate."""
    rates = NoiseRates().rates
    out = noise.inject_missing(_typed(spark, data_dir), [F.col(ID)], rates, SEED)
    return out.select(ID, "car_make", "model_name", "color", "fuel_type")


def swap_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make and model traded in about 3% of listings."""
    out = noise.swap_columns(_typed(spark, data_dir), [F.col(ID)], "car_make", "model_name", 0.03, SEED)
    return out.select(ID, "car_make", "model_name")


def skew_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot make forced onto about 80% of listings."""
    out = an.skew_key(_typed(spark, data_dir), [F.col(ID)], "car_make", "Toyota", 0.8, SEED)
    return out.select(ID, "car_make")


def vary_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, price, mileage and owners rendered in the feeds' text formats."""
    out = noise.vary_formats(_typed(spark, data_dir), [F.col(ID)], SEED)
    return out.select(ID, *[F.col(f"{c}_text").alias(f"{c}_raw") for c in ("year", "price", "mileage", "owners")])


def synthesize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh listing drawn from the feed vocabularies and ranges for every listing id."""
    return noise.synthesize_listings(_typed(spark, data_dir).select(ID), [F.col(ID)], SEED)


def messy_listing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dirty feed's eight raw cells for every listing id: drawn, formatted, blanked,
    swapped, misplaced and padded as careless feeds are."""
    return dirty_listing_cells(_typed(spark, data_dir).select(ID), [F.col(ID)], SEED, passing=False)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named typed_listings) stating what the jobs above
# return, for tests.
# ---------------------------------------------------------------------------

_TYPED_COUNTS = f"""(SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE car_make IS NULL) AS null_car_make,
    count(*) FILTER (WHERE model_name IS NULL) AS null_model_name,
    count(*) FILTER (WHERE year IS NULL) AS null_year,
    count(*) FILTER (WHERE price_usd IS NULL) AS null_price_usd,
    count(*) FILTER (WHERE mileage_km IS NULL) AS null_mileage_km,
    count(*) FILTER (WHERE year IS NOT NULL AND (year < 1990 OR year > {AS_OF_YEAR})) AS bad_years,
    count(*) FILTER (WHERE price_usd < 0) AS negative_prices,
    (SELECT count(*) FROM (SELECT DISTINCT car_make, model_name, year FROM typed_listings) d)
      AS distinct_keys
  FROM typed_listings) s"""


def _null_rate_rows(first_position: int | None) -> list[str]:
    out = []
    for i, c in enumerate(CRITICAL_TYPED):
        obs = duck.share(f"null_{c}", "total_rows")
        pos = None if first_position is None else first_position + i
        out.append(duck.report_row(pos, "check_null_rate", c, obs, 0.5, duck.status_above(obs, 0.5),
                                   _TYPED_COUNTS))
    return out


def _range_row(position: int | None) -> str:
    obs = duck.share("bad_years", "total_rows")
    return duck.report_row(position, "check_range_rate", "year", obs, 0.1, duck.status_above(obs, 0.1),
                           _TYPED_COUNTS)


def _non_negative_row(position: int | None) -> str:
    return duck.report_row(position, "check_non_negative", "price_usd", "negative_prices", 0,
                           duck.status_above("negative_prices", 0), _TYPED_COUNTS)


def _duplicate_row(position: int | None) -> str:
    obs = "(total_rows - distinct_keys)"
    return duck.report_row(position, "check_duplicate_keys", None, obs, 0,
                           f"CASE WHEN {obs} > 0 THEN 'warn' ELSE 'pass' END", _TYPED_COUNTS)


CHECK_NULL_RATE_SQL = "\nUNION ALL\n".join(_null_rate_rows(None))
CHECK_RANGE_RATE_SQL = _range_row(None)
CHECK_NON_NEGATIVE_SQL = _non_negative_row(None)
CHECK_DUPLICATE_KEYS_SQL = _duplicate_row(None)

TYPED_LISTING_GATE_SQL = "\nUNION ALL\n".join(
    [duck.report_row(1, "check_min_rows", None, "total_rows", 100, duck.status_below("total_rows", 100),
                     _TYPED_COUNTS)]
    + [duck.report_row(2 + i, "check_required_columns", c, "1", 1, "'pass'", _TYPED_COUNTS)
       for i, c in enumerate(CRITICAL_TYPED)]
    + _null_rate_rows(7) + [_range_row(12), _non_negative_row(13), _duplicate_row(14)])

TYPED_QUALITY_COUNTS_SQL = f"""SELECT total_rows, null_car_make AS null_make, null_model_name AS null_model,
    null_year, null_price_usd AS null_price, null_mileage_km AS null_mileage, bad_years, negative_prices
    FROM {_TYPED_COUNTS}"""

CURATE_TYPED_LISTINGS_SQL = duck.curated_from("SELECT * FROM typed_listings", "listing_id")

LOWERCASE_COLOR_SQL = "SELECT listing_id, lower(color) AS color FROM typed_listings"

DISTANCE_PER_YEAR_SQL = (f"SELECT listing_id, {duck.per_year('mileage_km', 'year')} AS total_miles_per_year "
                         "FROM typed_listings")

LINEAR_PRICE_FEATURES_SQL = "SELECT listing_id, " + ", ".join(
    f"CAST(price_usd AS DOUBLE) * {i} + CAST(mileage_km AS DOUBLE) AS derived_{i}" for i in range(5)
) + " FROM typed_listings"

LISTING_DATE_STAMP_SQL = (f"SELECT listing_id, {duck.RUN_TS_SQL} AS audit_timestamp, "
                          "make_date(year, 1, 1) AS listing_date FROM typed_listings")

DROP_INCOMPLETE_SQL = """SELECT * FROM typed_listings WHERE car_make IS NOT NULL AND model_name IS NOT NULL
    AND year IS NOT NULL AND price_usd IS NOT NULL AND mileage_km IS NOT NULL"""

FILTER_YEAR_RANGE_SQL = f"SELECT * FROM typed_listings WHERE year BETWEEN 1990 AND {AS_OF_YEAR}"

FILTER_PRICE_RANGE_SQL = "SELECT * FROM typed_listings WHERE price_usd BETWEEN 500 AND 200000"

REPLICATE_LISTINGS_SQL = "SELECT t.* FROM typed_listings t, range(2000) r"

RANDOM_DIMENSION_CROSS_SQL = "SELECT t.* FROM typed_listings t, range(100) r"

SAME_MAKE_PAIR_COUNT_SQL = """SELECT CAST(coalesce(sum(n * n), 0) AS DECIMAL(38, 0)) AS pairs FROM
    (SELECT count(*) AS n FROM typed_listings WHERE car_make IS NOT NULL GROUP BY car_make) g"""

DISTINCT_MAKE_MODEL_YEAR_SQL = "SELECT DISTINCT car_make, model_name, year FROM typed_listings"

DUPLICATE_KEY_GROUPS_SQL = """SELECT car_make, model_name, year, count(*) AS rows FROM typed_listings
    GROUP BY car_make, model_name, year HAVING count(*) > 1"""
