"""Typed target tables with atomic full refreshes, on plain Parquet tables.

A target table is published as a view with the table's name. Each refresh writes a new,
uniquely named snapshot table and then repoints the view with ``ALTER VIEW ... AS``, so
readers see either the old rows or the new ones, never a mix or nothing, and a failed
write leaves the view on the previous snapshot. The snapshot is written from a frame
already conformed to the declared schema, so the schema never drifts.

Identity: ``row_id`` is ``monotonically_increasing_id() + after + 1``. It needs no shuffle
and no single-partition numbering. The largest id written is collected with
``DataFrame.observe`` during the write and kept as a view property, which becomes the
next refresh's ``after``; ids are therefore never reused, though they may have gaps.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeeds.operators.columns import quoted

MAX_ROW_ID_PROPERTY = "sparkfeeds.max_row_id"
_SNAPSHOT_MARK = "__snapshot_"

# Snapshots written by this process; only these are ever expired automatically.
_WRITTEN_HERE: set[str] = set()


class SchemaMismatchError(ValueError):
    """A frame cannot be stored in the declared schema without loss."""


class EmptySnapshotError(ValueError):
    """A refresh produced no rows and empty refreshes were not allowed."""


@dataclass(frozen=True)
class WriteResult:
    table: str
    snapshot: str
    rows: int
    max_row_id: int


def _split(name: str) -> tuple[str | None, str]:
    parts = name.rsplit(".", 1)
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def _snapshot_prefix(name: str) -> str:
    database, table = _split(name)
    return (f"{database}." if database else "") + table + _SNAPSHOT_MARK


def _new_snapshot_name(name: str) -> str:
    return f"{_snapshot_prefix(name)}{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def _snapshots(spark: SparkSession, name: str) -> list[str]:
    database, table = _split(name)
    prefix = table + _SNAPSHOT_MARK
    found = [t.name for t in spark.catalog.listTables(database) if t.name.startswith(prefix)]
    return sorted((f"{database}." if database else "") + t for t in found)


def _select_list(schema: T.StructType) -> str:
    return ", ".join("`" + f.name.replace("`", "``") + "`" for f in schema.fields)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def max_row_id(spark: SparkSession, name: str) -> int:
    """The largest row_id the table has used, 0 for a new table."""
    if not table_exists(spark, name):
        return 0
    for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if row[0] == MAX_ROW_ID_PROPERTY:
            return int(row[1])
    return 0


def read_table(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The published rows of ``name``, or no rows with ``schema`` when it does not exist yet."""
    if table_exists(spark, name):
        return spark.table(name)
    return spark.createDataFrame([], schema)


def _create_view(spark: SparkSession, name: str, schema: T.StructType, snapshot: str, top_id: int) -> None:
    """Publish a table's first snapshot and its id high-water mark in one statement."""
    spark.sql(
        f"CREATE VIEW {name} TBLPROPERTIES ('{MAX_ROW_ID_PROPERTY}' = '{top_id}') "
        f"AS SELECT {_select_list(schema)} FROM {snapshot}"
    )


def superseded_snapshots(spark: SparkSession, name: str, keep: int = 2) -> list[str]:
    """Snapshot tables of ``name``, from any session, older than its ``keep`` newest ones.

    A refresh drops only those that its own process wrote; a nightly job can list the rest
    here and drop them once no reader is left on them.
    """
    return _snapshots(spark, name)[:-keep]


def create_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty typed table (an empty first snapshot and its view) if absent."""
    database, _ = _split(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if table_exists(spark, name):
        return
    snapshot = _new_snapshot_name(name)
    spark.createDataFrame([], schema).write.format("parquet").saveAsTable(snapshot)
    _WRITTEN_HERE.add(snapshot)
    _create_view(spark, name, schema, snapshot, 0)


def reset_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Drop the table and all its snapshots, then create it empty with ``schema``."""
    database, _ = _split(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    for snapshot in _snapshots(spark, name):
        spark.sql(f"DROP TABLE IF EXISTS {snapshot}")
        _WRITTEN_HERE.discard(snapshot)
    create_table(spark, name, schema)


def assign_row_ids(df: DataFrame, after: int = 0, column: str = "row_id") -> DataFrame:
    """Add a unique BIGINT id above ``after`` as the first column; ids may have gaps."""
    ids = (F.monotonically_increasing_id() + F.lit(after + 1)).cast("bigint").alias(column)
    return df.select(ids, *(quoted(c) for c in df.columns if c != column))


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _stores_without_loss(source: T.DataType, target: T.DataType) -> bool:
    if source == target or isinstance(source, T.NullType):
        return True
    s_rank, t_rank = _INTEGRAL_RANK.get(type(source)), _INTEGRAL_RANK.get(type(target))
    if s_rank and t_rank:
        return s_rank <= t_rank
    if isinstance(source, T.FloatType) and isinstance(target, T.DoubleType):
        return True
    if s_rank and isinstance(target, T.DecimalType):
        digits = {1: 3, 2: 5, 3: 10, 4: 20}[s_rank]
        return target.precision - target.scale >= digits
    if isinstance(source, T.DecimalType) and isinstance(target, T.DecimalType):
        return target.scale >= source.scale and (
            target.precision - target.scale >= source.precision - source.scale
        )
    return False


def conform_to_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit a frame to a declared schema by name.

    Columns are matched ignoring case and put in declared order; declared columns the
    frame omits become typed NULLs. An extra column, or one whose type cannot be stored
    without loss, raises ``SchemaMismatchError`` instead of being dropped or cast.
    """
    by_lower = {c.lower(): c for c in df.columns}
    declared = {f.name.lower() for f in schema.fields}
    extra = [c for c in df.columns if c.lower() not in declared]
    if extra:
        raise SchemaMismatchError(f"columns {extra} are not in the declared schema")
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if not _stores_without_loss(types[source], field.dataType):
            raise SchemaMismatchError(
                f"column {source!r} of type {types[source].simpleString()} cannot be stored as "
                f"{field.dataType.simpleString()}"
            )
        exprs.append(quoted(source).cast(field.dataType).alias(field.name))
    return df.select(*exprs)


def overwrite_table(
    df: DataFrame,
    name: str,
    schema: T.StructType,
    allow_empty: bool = False,
    keep_snapshots: int = 2,
) -> WriteResult:
    """Replace all rows of ``name`` in one step, keeping its declared schema.

    ``df`` holds the business columns; when the schema declares ``row_id`` it is
    assigned here above every id the table used before. The table is created if absent. If the write fails, or produces
    no rows while ``allow_empty`` is false, the published rows stay as they were.
    """
    spark = df.sparkSession
    database, _ = _split(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    existed = table_exists(spark, name)
    has_identity = "row_id" in schema.fieldNames()
    after = max_row_id(spark, name)
    body = T.StructType([f for f in schema.fields if f.name != "row_id"])
    rows = conform_to_table(df, body)
    if has_identity:
        rows = assign_row_ids(rows, after)
    top_id = F.max("row_id") if has_identity else F.lit(None).cast("bigint")
    stats = Observation("refresh")
    observed = rows.observe(stats, F.count(F.lit(1)).alias("rows"), top_id.alias("max_row_id"))
    snapshot = _new_snapshot_name(name)
    observed.write.format("parquet").saveAsTable(snapshot)
    _WRITTEN_HERE.add(snapshot)
    metrics = stats.get
    written = int(metrics.get("rows") or 0)
    if written == 0 and not allow_empty:
        spark.sql(f"DROP TABLE IF EXISTS {snapshot}")
        raise EmptySnapshotError(f"refusing to replace {name} with an empty snapshot")
    new_max = max(after, int(metrics.get("max_row_id") or after))
    if not existed:
        # A new table: its first snapshot is published directly, with its high-water mark.
        _create_view(spark, name, schema, snapshot, new_max)
        return WriteResult(name, snapshot, written, new_max)
    # Record the id high-water mark before publishing: a crash in between only leaves a gap.
    spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ('{MAX_ROW_ID_PROPERTY}' = '{new_max}')")
    spark.sql(f"ALTER VIEW {name} AS SELECT {_select_list(schema)} FROM {snapshot}")
    # Keep the previous snapshot for readers still on it; expire older ones written here.
    for old in superseded_snapshots(spark, name, keep_snapshots):
        if old in _WRITTEN_HERE:
            spark.sql(f"DROP TABLE IF EXISTS {old}")
            _WRITTEN_HERE.discard(old)
    return WriteResult(name, snapshot, written, new_max)
