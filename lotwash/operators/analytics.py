"""Aggregates, replication and the skew study over listings.

Aggregations group on the make (and year) with Spark's partial aggregation, so a hot
make sends one partial row per map task instead of all its rows. The make self-join is
never materialized: its only figure, the pair count, is the sum of squared group sizes.
The 2,000-fold replication with a forced hot make is summarized by drawing, per source
row, how many of its copies turn into the hot make, so the work stays proportional to
the source rows instead of to the copies.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwash.functions.draws import binomial, chance, uniform

#: Tasks that copy rows, for each core of the cluster.
TASKS_PER_CORE = 4


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """Every row exactly `copies` times, no copy number kept; 0 gives no rows.

    The rows are dealt evenly over the cluster first, so that all cores make copies, also
    of a table that is read by one task. Each task then streams its rows times `copies` to
    whatever follows; to summarize copies, use the weighted parts below instead.
    """
    if copies <= 0:
        return df.limit(0)
    if copies == 1:
        return df
    cols = df.columns
    spread = df.repartition(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).select(*cols)


def replicate_numbered(df: DataFrame, copies: int, name: str = "copy_id") -> DataFrame:
    """Every row `copies` times with its copy number 0..copies-1 in `name`."""
    return df.select(*df.columns, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(name))


def summarize_makes(df: DataFrame, make: str = "car_make", price: str = "price_usd",
                    mileage: str = "mileage_km") -> DataFrame:
    """Per make: total_listings, avg_price, total_mileage, price_stddev (sample),
    max_mileage, min_price. NULL is a group; spellings are not merged."""
    return df.groupBy(make).agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.avg(price).alias("avg_price"),
        F.sum(F.col(mileage).cast("double")).alias("total_mileage"),
        F.stddev_samp(price).alias("price_stddev"),
        F.max(mileage).alias("max_mileage"),
        F.min(price).alias("min_price"),
    )


def summarize_make_years(df: DataFrame, make: str = "car_make", year: str = "year",
                         price: str = "price_usd") -> DataFrame:
    """Per (make, year): cnt and avg_price; NULL in either key is its own group."""
    return df.groupBy(make, year).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg(price).alias("avg_price"),
    )


def sort_by_count(df: DataFrame, count_col: str = "cnt", ties: Sequence[str] = ()) -> DataFrame:
    """Largest count first; optional columns break ties."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(t).asc_nulls_first() for t in ties])


def pair_count(df: DataFrame, key: str = "car_make") -> DataFrame:
    """One row, `pairs`: the number of rows an inner self equi-join on key would give.

    Sum over non-NULL keys of the squared group size, exact beyond 64 bits; 0 on empty input.
    """
    return weighted_pair_count(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")), key, "n")


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations held by more than one row (NULL equal to NULL), with `rows`."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """A page of n rows; ordered by the given columns when asked, else any rows."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


@contextlib.contextmanager
def materialized(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persists df for the block and releases it afterwards.

    Lost blocks are recomputed from the plan, which is deterministic here.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


# ---------------------------------------------------------------------------
# The skew study: n copies per row, each turning into the hot make with chance p.
# ---------------------------------------------------------------------------

def skew_key(df: DataFrame, keys: Sequence[Column | str], column: str = "car_make",
             hot: str = "Toyota", p: float = 0.8, seed: int = 42) -> DataFrame:
    """Replaces column with `hot` in each row independently with chance p (NULLs too)."""
    return df.withColumn(column, F.when(chance(seed, "skew_" + column, keys, p), F.lit(hot))
                         .otherwise(F.col(column)))


def weighted_skew_parts(df: DataFrame, keys: Sequence[Column | str], copies: int, hot: str,
                        p: float, seed: int, make: str = "car_make") -> DataFrame:
    """Each source row as at most two weighted parts: `weight` copies under the hot make
    and the rest under its own make. Weights are Binomial(copies, p) draws keyed by the
    row, so the parts describe the copies exactly as n independent trials would."""
    others = [c for c in df.columns if c != make]
    drawn = (df.withColumn("_u", uniform(seed, "skew_copies", keys))
             .withColumn("_hot_copies", binomial(F.col("_u"), copies, p)))
    hot_copies = F.col("_hot_copies")
    parts = F.array(
        F.struct(F.lit(hot).alias(make), hot_copies.alias("weight")),
        F.struct(F.col(make).alias(make), (F.lit(copies) - hot_copies).alias("weight")),
    )
    return (drawn.select(*others, F.inline(parts))
            .filter(F.col("weight") > 0))


def weighted_moments(parts: DataFrame, keys: Sequence[str], price: str = "price_usd",
                     mileage: str = "mileage_km", weight: str = "weight") -> DataFrame:
    """Additive per-group moments of rows that each stand for `weight` identical copies:
    total_listings, _n (copies with a price), _sx, _sxx (weighted price sums),
    total_mileage, max_mileage, min_price. Groups of these roll up exactly."""
    w = F.col(weight).cast("double")
    x = F.col(price).cast("double")
    m = F.col(mileage).cast("double")
    return parts.groupBy(*keys).agg(
        F.sum(F.col(weight)).cast("bigint").alias("total_listings"),
        F.sum(F.when(x.isNotNull(), w)).alias("_n"),
        F.sum(w * x).alias("_sx"),
        F.sum(w * x * x).alias("_sxx"),
        F.sum(w * m).alias("total_mileage"),
        F.max(mileage).alias("max_mileage"),
        F.min(price).alias("min_price"),
    )


def roll_up_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """weighted_moments of coarser groups, from those of finer ones."""
    return moments.groupBy(*keys).agg(
        F.sum("total_listings").cast("bigint").alias("total_listings"),
        F.sum("_n").alias("_n"),
        F.sum("_sx").alias("_sx"),
        F.sum("_sxx").alias("_sxx"),
        F.sum("total_mileage").alias("total_mileage"),
        F.max("max_mileage").alias("max_mileage"),
        F.min("min_price").alias("min_price"),
    )


def finish_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The make summary's columns from moments: the mean and the sample standard
    deviation (from the weighted sum of squares) of price, NULL below two copies."""
    n, sx, sxx = F.col("_n"), F.col("_sx"), F.col("_sxx")
    var = F.greatest((sxx - sx * sx / n) / (n - F.lit(1.0)), F.lit(0.0))
    return moments.select(
        *keys,
        "total_listings",
        F.try_divide(sx, n).alias("avg_price"),
        "total_mileage",
        F.when(n >= 2, F.sqrt(var)).alias("price_stddev"),
        "max_mileage",
        "min_price",
    )


def summarize_weighted_makes(parts: DataFrame, make: str = "car_make", price: str = "price_usd",
                             mileage: str = "mileage_km", weight: str = "weight") -> DataFrame:
    """summarize_makes over rows that each stand for `weight` identical copies.

    Counts and sums are weighted; the sample standard deviation comes from the weighted
    sum of squares; maxima and minima ignore weights.
    """
    return finish_moments(weighted_moments(parts, [make], price, mileage, weight), [make])


def weighted_pair_count(summary: DataFrame, make: str = "car_make",
                        count_col: str = "total_listings") -> DataFrame:
    """Self-join pair count from per-make counts (non-NULL makes only)."""
    n = F.col(count_col).cast("decimal(38,0)")
    return summary.filter(F.col(make).isNotNull()).agg(
        F.coalesce(F.sum(n * n), F.lit(0)).cast("decimal(38,0)").alias("pairs"))
