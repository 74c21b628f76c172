"""Dropped CSV files held as raw lines: (file_path, line_no, landed_at, line).

Line 1 of each file is its header; every later non-blank line is one record. Headers
form a small per-file table (one row per file) that is joined onto the records with a
broadcast when the file count allows, so the records, however unevenly spread over
files, are never shuffled to meet their header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.config import HEADER_TO_TYPED, RAW_HEADERS
from lotwash.functions.csvtext import field_at, last_position, repeated_names, split_fields
from lotwash.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def header_lines(lines: DataFrame) -> DataFrame:
    """(file_path, names): each file's header fields, literal, in order."""
    return (lines.filter(F.col("line_no") == 1)
            .select("file_path", split_fields(F.col("line")).alias("names")))


def record_lines(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, landed_at, fields) for every non-blank line after the header."""
    return (lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_path", "line_no", "landed_at", split_fields(F.col("line")).alias("fields")))


def _slot(name: str) -> str:
    return "at_" + "".join(ch if ch.isalnum() else "_" for ch in name.strip()).lower()


SLOTS: dict[str, str] = {name: _slot(name) for name in RAW_HEADERS}


def file_info(lines: DataFrame) -> DataFrame:
    """Per file: names, the last position of each standard header name (0 if absent)
    and the number of repeated names."""
    heads = header_lines(lines)
    return heads.select(
        "file_path",
        "names",
        *[last_position(F.col("names"), name).alias(SLOTS[name]) for name in RAW_HEADERS],
        repeated_names(F.col("names")).alias("repeated"),
    )


@dataclass
class FeedBatch:
    """A set of dropped files: per-file header facts and their records."""

    lines: DataFrame
    files: DataFrame
    file_count: int
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @classmethod
    def of(cls, lines: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> "FeedBatch":
        """Counts the header lines to choose the join. line_no = 1 is pushed into the scan,
        so reading them again later is cheap, and nothing is kept that could go stale when
        a file is replaced in place."""
        files = file_info(lines)
        return cls(lines, files, files.count(), broadcast_rows)

    def files_for_join(self) -> DataFrame:
        return bounded_broadcast(self.files, self.file_count, self.broadcast_rows)

    def records_with_header(self) -> DataFrame:
        """Records joined to their file's header facts."""
        return record_lines(self.lines).join(self.files_for_join(), "file_path", "inner")

    def named_values(self) -> DataFrame:
        """(file_path, line_no, landed_at, car_make .. num_owners as raw strings): for each
        standard header name, the record's field at the last position holding it; NULL
        where the record is shorter, the field empty or the name absent."""
        recs = self.records_with_header()
        return recs.select(
            "file_path", "line_no", "landed_at",
            *[field_at(F.col("fields"), F.col(SLOTS[n])).alias(HEADER_TO_TYPED[n])
              for n in RAW_HEADERS],
        )


def csv_header(lines: DataFrame) -> DataFrame:
    """(file_path, position, header_name): one row per header field, duplicates kept."""
    return header_lines(lines).select(
        "file_path", F.posexplode("names").alias("pos", "header_name")
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("position"), "header_name")


def csv_scan(batch: FeedBatch) -> DataFrame:
    """(file_path, line_no, position, column_name, value): one row per record and header
    position; value NULL where empty or missing; fields past the header are dropped."""
    recs = batch.records_with_header()
    exploded = recs.select("file_path", "line_no", "fields",
                           F.posexplode("names").alias("pos", "column_name"))
    position = (F.col("pos") + 1).cast("int")
    return exploded.select("file_path", "line_no", position.alias("position"), "column_name",
                           field_at(F.col("fields"), position).alias("value"))


def lines_from_files(spark, path: str) -> DataFrame:
    """Dropped CSV files under path as lines: (file_path, line_no, landed_at, line).

    Files are split and read in parallel like any text input. landed_at is the file's
    modification time. line_no is 1 for each file's first line and grows with the
    line's position after it: the split's byte offset plus the line's index inside the
    split, which is unique and ordered within the file without gathering a file into
    one task; numbers after the first line may have gaps. The text reader removes a
    UTF-8 byte-order mark at the start of a file.
    """
    text = spark.read.text(path)
    lines = (text
             .select(F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.monotonically_increasing_id().alias("_order")))
    # The first order number of each split: one row per split, counted before a broadcast.
    starts = lines.groupBy("file_path", "block_start").agg(F.min("_order").alias("_first"))
    side = bounded_broadcast(starts, starts.count())
    numbered = lines.join(side, ["file_path", "block_start"])
    line_no = F.col("block_start") + F.col("_order") - F.col("_first") + F.lit(1)
    return numbered.select("file_path", line_no.cast("bigint").alias("line_no"), "landed_at", "line")
