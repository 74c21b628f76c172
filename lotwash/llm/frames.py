"""Helpers shared by the corpus operators: Arrow passes over texts and durable cuts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwash import session

#: Words are runs of anything but ASCII white space (blank, tab, line breaks).
WORD_GAP = r"[\x20\x09-\x0D]+"


def text_bytes(column: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as an empty one."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def map_batches(rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str | StructType,
                slice_rows: int = 1 << 20) -> DataFrame:
    """Apply `work` to every Arrow batch; it returns the output columns by name.

    Batches are independent of each other, so a lost task is simply run again. With
    `slice_rows`, `work` gets so many rows at a time, for results as large as their texts.
    """
    names = schema.names if isinstance(schema, StructType) else re.findall(r"(?:^|, )(\w+) ", schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                made = work(batch.slice(at, slice_rows))
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x := made[n], pa.Array) else pa.array(x) for n in names], names)

    return rows.mapInArrow(run, schema)


def unused(rows: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where `rows` has such a column already."""
    taken = {column.lower() for column in rows.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def durable(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there.

    Later steps read these files, so losing an executor doesn't repeat the work.
    """
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(session.shared_dir(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """As `durable`, for texts: as Parquet they take less room, and later steps read only their columns."""
    path = session.work_path(rows.sparkSession, f"rows-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
