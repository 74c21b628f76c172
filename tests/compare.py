"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listing_rows", "feed_lines", "typed_listings")


SPARK_TYPE_OF = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "FLOAT": "float", "DOUBLE": "double",
    "BOOLEAN": "boolean", "DECIMAL(38,0)": "decimal(38,0)", "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def duck_types(data_dir: str, sql: str) -> list[str]:
    """Spark type names of the SQL's result columns."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(f"SELECT * FROM ({sql}) q LIMIT 0")
    return [SPARK_TYPE_OF.get(str(d[1]), str(d[1])) for d in cur.description]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if v is None:
        return ("0", "")
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", float(v))
    return ("s", str(v))


def _key(row):
    out = []
    for tag, v in row:
        if tag == "f":
            out.append((tag, float(f"{v:.6g}")))
        else:
            out.append((tag, v))
    return tuple(out)


def same_rows(spark_rows, duck_rows_, rel=1e-6) -> str | None:
    """None when equal as multisets (floats within rel); else a description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for (ta, va), (tb, vb) in zip(ra, rb):
            if ta == "f" and tb == "f":
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {ra} != {rb}"
            elif (ta, va) != (tb, vb):
                return f"row {i}: {ra} != {rb}"
    return None
