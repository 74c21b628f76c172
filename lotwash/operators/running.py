"""Running totals over a whole table in order, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """A total that can be built in parts: `combine` sums up a column, `add` joins two results."""

    combine: Callable[[Column], Column] = F.sum
    add: Callable[[Column, Column], Column] = lambda a, b: a + b


def running_totals(df: DataFrame, block: Column, order: Sequence[str], totals: Mapping[str, Total]) -> DataFrame:
    """df with the columns of `totals` replaced by their totals over all rows up to each one.

    `block` has to rise with `order`, as a timestamp's day does with the timestamp. Rows are
    ordered within their block only; what came before follows from one total per block.
    """
    blocks = df.withColumn("_block", block)
    whole = blocks.groupBy("_block").agg(*[t.combine(F.col(n)).alias(n) for n, t in totals.items()])
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    some = F.count(F.lit(1)).over(earlier) > 0
    before = whole.select(F.col("_block").alias("_of"), *[F.when(some, t.combine(F.col(n)).over(earlier)).alias("_before_" + n) for n, t in totals.items()])
    so_far = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = blocks.withColumns({n: t.combine(F.col(n)).over(so_far) for n, t in totals.items()})
    joined = within.join(before, F.col("_block").eqNullSafe(F.col("_of")))
    summed = {n: F.when(F.col("_before_" + n).isNull(), F.col(n)).otherwise(t.add(F.col("_before_" + n), F.col(n))) for n, t in totals.items()}
    return joined.select(*[summed[n].alias(n) if n in summed else F.col(n) for n in df.columns])
