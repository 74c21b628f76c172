"""Jobs over feed_lines: the raw text of dropped CSV files, one row per physical line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.config import CRITICAL_HEADERS, HEADER_TO_TYPED, RAW_HEADERS
from lotwash.jobs import duck
from lotwash.jobs.params import AS_OF_YEAR, RUN_TS
from lotwash.operators import quality as q
from lotwash.plans.feeds import file_reports, gated_load, typed_records
from lotwash.session import work_path
from lotwash.sources import feeds
from lotwash.sources.files import read_table

LINES = "feed_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's literal header names in order, duplicates and padding kept."""
    return feeds.csv_header(_lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's fields under its file's own header names."""
    return feeds.csv_scan(feeds.FeedBatch.of(_lines(spark, data_dir)))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and standard header name: present exactly or not."""
    files = feeds.file_info(_lines(spark, data_dir))
    checks = [q.Check("check_required_columns", name, (F.col(feeds.SLOTS[name]) > 0).cast("double"), 1,
                      q.FAIL_BELOW) for name in RAW_HEADERS]
    return q.without_position(q.report(files, checks, keep=("file_path",)))


def check_duplicate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: how many header names occur more than once."""
    files = feeds.file_info(_lines(spark, data_dir))
    checks = [q.Check("check_duplicate_headers", None, F.col("repeated"), 0, q.FAIL_ABOVE)]
    return q.without_position(q.report(files, checks, keep=("file_path",)))


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw gate's sixteen checks for every file on its own."""
    return file_reports(feeds.FeedBatch.of(_lines(spark, data_dir)))


def feed_files_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record typed by header name, whatever its file's column order."""
    return typed_records(feeds.FeedBatch.of(_lines(spark, data_dir)))


def gated_feed_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files gated one by one; records of passing files curated and written by year."""
    batch = feeds.FeedBatch.of(_lines(spark, data_dir))
    base = work_path(spark, "gated_feed_etl", data_dir)
    return gated_load(batch, f"{base}/curated", f"{base}/rejected_files", AS_OF_YEAR, RUN_TS)


def rejected_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that a gated load set aside, as it lists them beside its curated output."""
    base = work_path(spark, "rejected_feed_files", data_dir)
    gated_load(feeds.FeedBatch.of(_lines(spark, data_dir)), f"{base}/curated", f"{base}/rejected_files", AS_OF_YEAR, RUN_TS)
    return spark.read.parquet(f"{base}/rejected_files")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over a view named feed_lines) stating what the jobs above
# return, for tests.
# ---------------------------------------------------------------------------

def _slot(name: str) -> str:
    return feeds.SLOTS[name]


_FEED_CTES = f"""
split AS (SELECT file_path, line_no, landed_at, line, {duck.split_fields('line')} AS fields FROM feed_lines),
heads AS (SELECT file_path, fields AS names FROM split WHERE line_no = 1),
recs AS (SELECT file_path, line_no, landed_at, fields FROM split WHERE line_no > 1 AND line <> ''),
rep AS (SELECT file_path, count(*) FILTER (WHERE c > 1) AS repeated FROM
          (SELECT file_path, n, count(*) AS c FROM (SELECT file_path, unnest(names) AS n FROM heads) u
           GROUP BY file_path, n) g GROUP BY file_path),
info AS (SELECT h.file_path, h.names,
          {", ".join(f"{duck.last_position('h.names', n)} AS {_slot(n)}" for n in RAW_HEADERS)},
          coalesce(rep.repeated, 0) AS repeated
         FROM heads h LEFT JOIN rep USING (file_path)),
vals AS (SELECT r.file_path, r.line_no, r.landed_at,
          {", ".join(f"{duck.field_at('r.fields', 'i.' + _slot(n))} AS {HEADER_TO_TYPED[n]}"
                     for n in RAW_HEADERS)}
         FROM recs r JOIN info i USING (file_path))"""

CSV_HEADER_SQL = f"""WITH {_FEED_CTES}
SELECT file_path, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS header_name
FROM heads"""

CSV_SCAN_SQL = f"""WITH {_FEED_CTES}
SELECT file_path, line_no, CAST(pos AS INTEGER) AS position, names[pos] AS column_name,
       {duck.field_at('fields', 'pos')} AS value
FROM (SELECT r.file_path, r.line_no, r.fields, h.names, unnest(range(1, len(h.names) + 1)) AS pos
      FROM recs r JOIN heads h USING (file_path)) x"""

CHECK_REQUIRED_COLUMNS_SQL = f"WITH {_FEED_CTES}\n" + "\nUNION ALL\n".join(
    duck.report_row(None, "check_required_columns", n, f"CASE WHEN {_slot(n)} > 0 THEN 1 ELSE 0 END", 1,
                    f"CASE WHEN {_slot(n)} > 0 THEN 'pass' ELSE 'fail' END", "info", keep="file_path, ")
    for n in RAW_HEADERS)

CHECK_DUPLICATE_HEADERS_SQL = f"WITH {_FEED_CTES}\n" + duck.report_row(
    None, "check_duplicate_headers", None, "repeated", 0, duck.status_above("repeated", 0), "info",
    keep="file_path, ")

_typed_names = [HEADER_TO_TYPED[h] for h in CRITICAL_HEADERS]

_FILE_STATS = f"""(SELECT i.file_path, i.repeated, {", ".join(f"i.{_slot(n)}" for n in RAW_HEADERS)},
    coalesce(s.rows, 0) AS rows, {", ".join(f"coalesce(s.m_{c}, 0) AS m_{c}" for c in _typed_names)},
    coalesce(s.cov, 0) AS cov
  FROM info i LEFT JOIN (
    SELECT file_path, count(*) AS rows,
      {", ".join(f"count(*) FILTER (WHERE {duck.is_missing(c)}) AS m_{c}" for c in _typed_names)},
      count(*) FILTER (WHERE {duck.has_four_digits('year')}) AS cov
    FROM vals GROUP BY file_path) s USING (file_path)) fs"""


def _file_report_rows() -> list[str]:
    k = "file_path, "
    rows = [duck.report_row(1, "check_min_rows", None, "rows", 100, duck.status_below("rows", 100),
                            _FILE_STATS, keep=k)]
    for i, n in enumerate(RAW_HEADERS):
        obs = f"CASE WHEN {_slot(n)} > 0 THEN 1 ELSE 0 END"
        rows.append(duck.report_row(2 + i, "check_required_columns", n, obs, 1,
                                    duck.status_below(obs, 1), _FILE_STATS, keep=k))
    rows.append(duck.report_row(10, "check_duplicate_headers", None, "repeated", 0,
                                duck.status_above("repeated", 0), _FILE_STATS, keep=k))
    for i, (h, c) in enumerate(zip(CRITICAL_HEADERS, _typed_names)):
        obs = duck.share(f"m_{c}", "rows")
        rows.append(duck.report_row(11 + i, "check_missing_rate", h, obs, 0.5, duck.status_above(obs, 0.5),
                                    _FILE_STATS, keep=k))
    obs = duck.share("cov", "rows")
    rows.append(duck.report_row(16, "check_pattern_coverage", RAW_HEADERS[2], obs, 0.5,
                                duck.status_below(obs, 0.5), _FILE_STATS, keep=k))
    return rows


_FILE_REPORTS = "\nUNION ALL\n".join(_file_report_rows())

FEED_FILE_VALIDATION_SQL = f"WITH {_FEED_CTES}\n{_FILE_REPORTS}"

_TYPED_RECORDS = f"""SELECT file_path, line_no, landed_at, car_make, model_name,
    {duck.parse_year('year')} AS year, {duck.parse_number('price_usd')} AS price_usd,
    {duck.parse_number('mileage_km')} AS mileage_km, color, fuel_type,
    {duck.parse_count('num_owners')} AS num_owners FROM vals"""

FEED_FILES_TO_TYPED_SQL = f"WITH {_FEED_CTES}\n{_TYPED_RECORDS}"

GATED_FEED_ETL_SQL = f"""WITH {_FEED_CTES},
reports AS ({_FILE_REPORTS}),
failing AS (SELECT DISTINCT file_path FROM reports WHERE status = 'fail')
{duck.curated_from(_TYPED_RECORDS + " WHERE file_path NOT IN (SELECT file_path FROM failing)",
                   "file_path, line_no, landed_at")}"""
