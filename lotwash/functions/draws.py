"""Repeatable random draws keyed by row content.

rand(seed) depends on how rows fall into partitions, so a retried or re-planned task
could draw differently. These draws hash a seed, a tag naming the decision and the
row's key columns with xxhash64, so a row draws the same value on every run, on any
cluster layout and after any task retry. Rows with equal keys draw equal values.
"""

from __future__ import annotations

import bisect
import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def _cols(keys: Sequence[Column | str]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def keyed_hash(seed: int, tag: str, keys: Sequence[Column | str]) -> Column:
    """64-bit hash of (seed, tag, keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *_cols(keys))


def uniform(seed: int, tag: str, keys: Sequence[Column | str]) -> Column:
    """A double uniform on [0, 1), from the top 53 bits of the keyed hash."""
    return F.shiftrightunsigned(keyed_hash(seed, tag, keys), 11).cast("double") / F.lit(_TWO_53)


def chance(seed: int, tag: str, keys: Sequence[Column | str], p: float) -> Column:
    """True with probability p."""
    return uniform(seed, tag, keys) < F.lit(float(p))


def choice_index(seed: int, tag: str, keys: Sequence[Column | str], n: int) -> Column:
    """An int uniform on 0..n-1."""
    return F.floor(uniform(seed, tag, keys) * F.lit(float(n))).cast("int")


def pick(seed: int, tag: str, keys: Sequence[Column | str], values: Sequence[Column]) -> Column:
    """One of the given column values, equally likely."""
    return F.element_at(F.array(*values), choice_index(seed, tag, keys, len(values)) + F.lit(1))


def uniform_int(seed: int, tag: str, keys: Sequence[Column | str], lo: int, hi: int) -> Column:
    """An integer uniform on lo..hi inclusive, as bigint."""
    span = hi - lo + 1
    return (F.floor(uniform(seed, tag, keys) * F.lit(float(span))) + F.lit(lo)).cast("bigint")


def binomial_cdf(n: int, p: float, tail: float = 1e-16) -> tuple[int, list[float]]:
    """Cumulative probabilities of Binomial(n, p) over the support that matters.

    Returns (lo, cdf) where cdf[i] = P(X <= lo + i); the dropped tails together
    weigh less than 2 * tail. The table depends only on n and p, never on data.
    """
    if n <= 0 or p <= 0.0:
        return 0, [1.0]
    if p >= 1.0:
        return n, [1.0]
    log_p, log_q = math.log(p), math.log1p(-p)

    def log_pmf(k: int) -> float:
        return (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            + k * log_p + (n - k) * log_q
        )

    mode = min(n, int((n + 1) * p))
    lo, hi = mode, mode
    log_floor = math.log(tail) - 5.0
    while lo > 0 and log_pmf(lo - 1) > log_floor:
        lo -= 1
    while hi < n and log_pmf(hi + 1) > log_floor:
        hi += 1
    pmf = [math.exp(log_pmf(k)) for k in range(lo, hi + 1)]
    total = sum(pmf)
    cdf, run = [], 0.0
    for v in pmf:
        run += v / total
        cdf.append(run)
    cdf[-1] = 1.0
    return lo, cdf


def _array_literal(values: list, element_type: str) -> Column:
    """An array constant from one string literal, folded once at planning time."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def binomial(u: Column, n: int, p: float, buckets: int = 4096) -> Column:
    """Inverse-CDF draw of Binomial(n, p) from a uniform column u, as bigint.

    The number of successes among n independent trials of chance p, drawn in one
    step instead of n; exact up to tails below 1e-16. u picks one of `buckets` equal
    slices of [0, 1); a table gives the smallest and largest outcome in each slice,
    and only when they differ are the few CDF steps inside the slice compared with u.
    """
    lo, cdf = binomial_cdf(n, p)
    if len(cdf) == 1:
        return F.lit(lo).cast("bigint")

    def outcome(x: float) -> int:
        return lo + bisect.bisect_left(cdf, x)

    first = [outcome(b / buckets) for b in range(buckets)]
    last = [outcome((b + 1) / buckets) for b in range(buckets)]
    slot = F.floor(u * F.lit(float(buckets))).cast("int") + F.lit(1)
    a = F.element_at(_array_literal(first, "int"), slot)
    z = F.element_at(_array_literal(last, "int"), slot)
    steps = F.slice(_array_literal([float(c) for c in cdf], "double"), a - F.lit(lo - 1),
                    F.greatest(z - a, F.lit(1)))
    inside = F.size(F.filter(steps, lambda c: c < u))
    return F.when(a == z, a).otherwise(a + inside).cast("bigint")
