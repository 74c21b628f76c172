"""Reading listing inputs: Parquet tables, raw CSV files and small generated dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lotwash.functions.draws import uniform


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in data_dir."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
             multi_line: bool = False) -> DataFrame:
    """Headered CSV as strings, cell and header padding kept, doubled quotes decoded.

    With `columns`, the file's header is skipped and the columns are named by position.
    Works on any Hadoop-compatible path; large files are split across tasks unless
    multi_line is set, which reads quoted line breaks inside cells but reads each file
    in one task.
    """
    reader = (spark.read
              .option("multiLine", multi_line)
              .option("header", True)
              .option("inferSchema", False)
              .option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("encoding", "UTF-8"))
    if columns:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def read_csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """The literal first line of every CSV file under path: (file_path, header_line).

    Every line is read, and the first of each file's first split kept, so one row per
    file is shuffled. Duplicates, case and padding are kept, unlike the CSV reader's names.
    """
    lines = (spark.read.text(path)
             .select(F.col("value"),
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("_order"))
             .filter(F.col("block_start") == 0))
    return lines.groupBy("file_path").agg(F.min_by("value", "_order").alias("header_line"))


def range_source(spark: SparkSession, n: int, name: str = "copy_id") -> DataFrame:
    """Ids 0..n-1 as a bigint column."""
    return spark.range(n).toDF(name)


def random_dimension(spark: SparkSession, rows: int = 100, seed: int = 42) -> DataFrame:
    """`rows` rows of (id, random_value), random_value uniform on [0, 1) and keyed by id."""
    return spark.range(rows).select(F.col("id"), uniform(seed, "random_dimension", [F.col("id")])
                                    .alias("random_value"))
