"""Test support: the data folders, a local Spark session and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF_SMALL = os.path.join(DATA_ROOT, "sf0.001")
SF_MAIN = os.path.join(DATA_ROOT, "sf0.01")
# A small copy of the tables with NULLs, repeated rows and repeated keys.
ODD = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd") if not os.path.isdir(
    os.path.join(DATA_ROOT, "odd")
) else os.path.join(DATA_ROOT, "odd")

DATA_DIRS = [d for d in (SF_MAIN, ODD) if os.path.isdir(d)]


def make_session() -> SparkSession:
    """A local session like the one tests run on; sets a checkpoint folder only when unset."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sparkfeeds-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_matches_sql(df, sql: str, data_dir: str, ignore: tuple[str, ...] = ()) -> None:
    """The Spark result equals the SQL result, as multisets of rows with the same columns."""
    columns, expected = duck(sql, data_dir)
    assert list(df.columns) == columns, f"columns differ: {df.columns} vs {columns}"
    keep = [i for i, c in enumerate(columns) if c not in ignore]
    got = sorted((tuple(_norm(r[i]) for i in keep) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(r[i]) for i in keep) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
