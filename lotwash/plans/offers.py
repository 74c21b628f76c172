"""Offers compared with each other: prices out of line, and the same car offered again."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwash.functions.parsing import strip_whitespace


def plain_name(name: str) -> Column:
    """A name without its letter case and surrounding white space."""
    return F.lower(strip_whitespace(name))


def price_outliers(listings: DataFrame, reach: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Listings priced further from their model's middle half than `reach` times its width.

    q1 and q3 are prices of the model itself, from quantile summaries that each task builds
    and the shuffle merges; their rank is off by one in `accuracy` at most.
    """
    priced = (listings.where("car_make IS NOT NULL AND model_name IS NOT NULL AND price_usd IS NOT NULL")
              .select("listing_id", "car_make", "model_name", "price_usd", plain_name("car_make").alias("_make"), plain_name("model_name").alias("_model")))
    limits = (priced.groupBy("_make", "_model").agg(F.percentile_approx("price_usd", [0.25, 0.75], accuracy).alias("q"))
              .select("_make", "_model", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")))
    low, high = F.col("q1").cast("double"), F.col("q3").cast("double")
    margin = reach * (high - low)
    return (priced.join(limits, ["_make", "_model"]).where((F.col("price_usd") < low - margin) | (F.col("price_usd") > high + margin))
            .select("listing_id", "car_make", "model_name", "price_usd", "q1", "q3"))


# ---------------------------------------------------------------------------
# The same car under several listing ids.
# ---------------------------------------------------------------------------

MILEAGE_REACH = 500
PRICE_REACH = 0.05

# Listings of one car are laid out on a grid. A cell spans MILEAGE_REACH and a price ratio of
# 1 - PRICE_REACH, so all listings in a cell are linked with each other, and none is linked
# with one beyond the next cell. However many listings a cell holds, it is one node.
_WIDTH = -math.log(1 - PRICE_REACH)
CELL_GROUPS = ["car", "column", "row", "group_id", "listings"]


def _links(points: DataFrame) -> DataFrame:
    """(car, column, row, to_column, to_row): neighbouring cells with a link between them.

    For two cells, sort the left one's listings, moved right by the reach, among the right
    one's. On the way from high mileage to low, the best price seen so far on the left tells
    for every listing on the right whether it has a link. No pair is built.
    """
    def seen_from(column: Column, row: Column, dr: int, side: int) -> Column:
        """A listing's part in comparing a cell with the one to its right (or above), `dr` rows up."""
        return F.struct(column.alias("column"), row.alias("row"), F.lit(dr).alias("up"), F.lit(side).alias("side"))

    column, row = F.col("column"), F.col("row")
    parts = [seen_from(column, row, d, 0) for d in (-1, 0, 1)] + [seen_from(column - 1, row - d, d, 1) for d in (-1, 0, 1)]
    across = points.select("car", "mileage", "size", F.explode(F.array(*parts)).alias("part")).select("car", "mileage", "size", "part.*")
    across = across.withColumn("at", F.when(F.col("side") == 0, F.col("mileage") + MILEAGE_REACH).otherwise(F.col("mileage")))
    so_far = Window.partitionBy("car", "column", "row", "up").orderBy(F.desc("at"), "side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.when(F.col("side") == 0, F.col("size"))
    closest = F.when(F.col("up") == -1, F.min(left).over(so_far)).otherwise(F.max(left).over(so_far))
    linked = across.withColumn("closest", closest).where((F.col("side") == 1) & F.col("closest").isNotNull())
    sideways = linked.where(_near_price(F.col("closest"), F.col("size")) | (F.col("up") == 0)).select(
        "car", "column", "row", (F.col("column") + 1).alias("to_column"), (F.col("row") + F.col("up")).alias("to_row"))
    cells = points.groupBy("car", "column", "row").agg(F.max("size").alias("high"), F.min("size").alias("low"))
    above = cells.select("car", "column", (row - 1).alias("row"), F.col("low").alias("next_low"))
    upwards = cells.join(above, ["car", "column", "row"]).where(_near_price(F.col("high"), F.col("next_low"))).select(
        "car", "column", "row", column.alias("to_column"), (row + 1).alias("to_row"))
    return sideways.union(upwards).distinct()


def _near_price(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= PRICE_REACH * F.greatest(a, b)


def _join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The group of every cell, car by car; rows without `first` are links.

    Rows come sorted by car. A car's cells are bounded by the spans of mileage and price,
    whatever its listings.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done: list[tuple] = []
    for car, of_car in groupby(rows, itemgetter(0)):
        cells, links = {}, []
        for _, column, row, first, listings, to_column, to_row in of_car:
            if first is None:
                links.append(((column, row), (to_column, to_row)))
            else:
                cells[column, row] = first, listings
        parent = {cell: cell for cell in cells}

        def root(cell):
            while parent[cell] != cell:
                parent[cell] = cell = parent[parent[cell]]
            return cell

        for a, b in links:
            parent[root(b)] = root(a)
        groups: dict[tuple, tuple[int, int]] = {}
        for cell, (first, listings) in cells.items():
            low, size = groups.get(root(cell), (first, 0))
            groups[root(cell)] = min(low, first), size + listings
        done += [(car, *cell, *groups[root(cell)]) for cell in cells]
        if len(done) > 10_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), CELL_GROUPS)
            done = []
    if done:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), CELL_GROUPS)


def same_car_groups(listings: DataFrame) -> DataFrame:
    """(listing_id, group_id, listings): every listing, with the smallest id and size of its group.

    Two listings are linked if make, model, year, colour and fuel agree, their mileages are
    at most MILEAGE_REACH apart and their prices at most PRICE_REACH of the larger one. Links
    carry on from listing to listing. A listing without make, model, year, price or mileage
    is on its own.
    """
    names = [plain_name(c).alias(c) for c in ("car_make", "model_name", "color", "fuel_type")]
    price, mileage = F.col("price_usd").cast("double"), F.col("mileage_km").cast("double")
    car = F.to_json(F.struct(*names, "year", F.signum(price).alias("sign")), {"ignoreNullFields": "false"})
    whole = F.col("car_make").isNotNull() & F.col("model_name").isNotNull() & F.col("year").isNotNull() & price.isNotNull() & ~F.isnan(price) & ~F.isnan(mileage) & mileage.isNotNull()
    row = F.when(price == 0, 0).otherwise(F.floor(F.ln(F.abs(price)) / _WIDTH)).cast("bigint")
    placed = listings.select("listing_id", F.when(whole, car).alias("car"), mileage.alias("mileage"), F.abs(price).alias("size"),
                             F.floor(mileage / MILEAGE_REACH).cast("bigint").alias("column"), row.alias("row"))
    known = placed.where("car IS NOT NULL")
    cells = known.groupBy("car", "column", "row").agg(F.min("listing_id").alias("first"), F.count("*").alias("listings"))
    links = _links(known.select("car", "column", "row", "mileage", "size").distinct())
    dealt = cells.unionByName(links, allowMissingColumns=True).repartition("car").sortWithinPartitions("car")
    grouped = dealt.mapInArrow(_join_cells, "car string, column bigint, row bigint, group_id bigint, listings bigint")
    found = known.select("listing_id", "car", "column", "row").join(grouped, ["car", "column", "row"]).select("listing_id", "group_id", "listings")
    alone = placed.where("car IS NULL").select("listing_id", F.col("listing_id").alias("group_id"), F.lit(1).cast("bigint").alias("listings"))
    return found.union(alone)
