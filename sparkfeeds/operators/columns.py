"""Projection operators of a feed load: each is one lazy ``select`` on the feed.

Headers are resolved by name, ignoring case, so column order in the export does not
matter and extra columns are ignored. Names may hold spaces, dots and parentheses;
they are always quoted before Spark parses them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeeds.functions import cleaning


class MissingHeaderError(ValueError):
    """A header the load maps is absent from the feed."""


def quoted(name: str) -> Column:
    """A column reference that takes the name literally (dots, spaces, backticks)."""
    return F.col("`" + name.replace("`", "``") + "`")


def snake_case(header: str) -> str:
    """A header in lower case with one underscore for whatever separates its words."""
    return re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def resolve_header(columns: Sequence[str], header: str) -> str:
    """The feed column matching ``header``: exact match first, then ignoring case, then in snake case.

    So ``ordered_quantity_sales_uom`` also finds ``Ordered Quantity (Sales UoM)``.
    """
    if header in columns:
        return header
    matches = [c for c in columns if c.lower() == header.lower()]
    matches = matches or [c for c in columns if snake_case(c) == snake_case(header)]
    if not matches:
        raise MissingHeaderError(f"header {header!r} is absent; the feed has {list(columns)}")
    return matches[0]


def resolve_headers(columns: Sequence[str], headers: Iterable[str]) -> dict[str, str]:
    """Resolve every mapped header at once, so all absent ones are reported together."""
    resolved, missing = {}, []
    for header in headers:
        try:
            resolved[header] = resolve_header(columns, header)
        except MissingHeaderError:
            missing.append(header)
    if missing:
        raise MissingHeaderError(f"headers {missing} are absent; the feed has {list(columns)}")
    return resolved


def unnamed_columns(columns: Iterable[str]) -> list[str]:
    """Columns whose header starts with 'Unnamed' (case-sensitive)."""
    return [c for c in columns if c.startswith("Unnamed")]


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop columns whose header starts with 'Unnamed', even when they hold data."""
    return df.drop(*unnamed_columns(df.columns))


def map_columns(
    df: DataFrame,
    mapping: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select feed columns by header and rename them; values are left unchanged.

    ``mapping`` holds (source header, target name) pairs in output order; one source may
    feed several targets. ``keep`` columns are passed through in front. A mapped header
    that is absent raises ``MissingHeaderError`` before any data is read.
    """
    resolved = resolve_headers(df.columns, [s for s, _ in mapping])
    kept = [quoted(resolve_header(df.columns, k)).alias(k) for k in keep]
    return df.select(*kept, *(quoted(resolved[s]).alias(t) for s, t in mapping))


def trim_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip outer U+0020 spaces from the given text columns (all string columns by default)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(
        *((cleaning.trim_spaces(quoted(c)) if c in targets else quoted(c)).alias(c) for c in df.columns)
    )


def cast_decimal(
    df: DataFrame, column: str, precision: int = 15, scale: int = 4, strict: bool = False, alias: str | None = None
) -> DataFrame:
    """Convert a text column to DECIMAL(precision, scale) with the lenient feed rule."""
    return df.withColumn(alias or column, cleaning.to_decimal(quoted(column), precision, scale, strict))


def cast_bigint(df: DataFrame, column: str, strict: bool = False, alias: str | None = None) -> DataFrame:
    """Convert a text column to BIGINT, truncating fractions as a non-ANSI cast does."""
    return df.withColumn(alias or column, cleaning.to_bigint(quoted(column), strict))


def tag_source(df: DataFrame, value: str = "DEMAND PLANNING", column: str = "source_system") -> DataFrame:
    """Add a constant source tag column."""
    return df.withColumn(column, F.lit(value))


def add_placeholders(df: DataFrame, fields: Sequence[tuple[str, T.DataType | str]]) -> DataFrame:
    """Add typed NULL columns for target fields with no source."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in fields})


def load_time(at: datetime | str | None = None) -> Column:
    """The load time: ``at`` when given, else the query's start time (one value per query)."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def stamp_load_time(df: DataFrame, at: datetime | str | None = None, column: str = "date_created") -> DataFrame:
    """Stamp every row of one load with the same load time."""
    return df.withColumn(column, load_time(at))
