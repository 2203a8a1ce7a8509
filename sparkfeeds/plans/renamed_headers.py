"""Guess what a renamed header used to be called, by what the column holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.functions.cleaning import clean
from sparkfeeds.operators.columns import MissingHeaderError, quoted, resolve_header


def missing_headers(columns: Sequence[str], headers: Sequence[str]) -> list[str]:
    """Those of the headers that no column answers to."""
    missing = []
    for header in headers:
        try:
            resolve_header(columns, header)
        except MissingHeaderError:
            missing.append(header)
    return missing


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(place, value, n): how many rows hold a cleaned value in the column at a place; NULL is a value."""
    cells = [F.struct(F.lit(i).alias("place"), clean(quoted(c).cast("string")).alias("value")) for i, c in enumerate(columns)]
    return df.select(F.inline(F.array(*cells))).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))


def header_suggestions(earlier: DataFrame, delivered: DataFrame, headers: Sequence[str]) -> DataFrame:
    """(missing_header, suggested_header, similarity): for each absent header the column most like it.

    ``earlier`` is a delivery with the known headers. The similarity of two columns is the share
    of rows they have in common, value by value: 1 for equal content in any order, 0 if no value
    is in both. On a tie the column further left is named. Columns are compared by counted
    values, so a value that fills a column is one row here.
    """
    missing = missing_headers(delivered.columns, headers)
    old_columns = [resolve_header(earlier.columns, h) for h in missing]
    spark = earlier.sparkSession
    rows_old, rows_new = earlier.count(), delivered.count()
    old = _value_counts(earlier, old_columns).toDF("old", "value", "n_old")
    new = _value_counts(delivered, delivered.columns).toDF("new", "new_value", "n_new")
    # Whole numbers until the end: shares over the product of both row counts.
    common = F.least(*(F.col(n).cast("decimal(19,0)") * F.lit(rows).cast("decimal(19,0)") for n, rows in (("n_old", rows_new), ("n_new", rows_old))))
    alike = (
        old.join(new, F.col("value").eqNullSafe(F.col("new_value")))
        .groupBy("old", "new")
        .agg((F.sum(common).cast("double") / float(max(rows_old * rows_new, 1))).alias("share"))
    )
    headings = spark.createDataFrame(
        [(i, header, j, column) for i, header in enumerate(missing) for j, column in enumerate(delivered.columns)],
        "old int, missing_header string, new int, suggested_header string",
    )
    best = Window.partitionBy("missing_header").orderBy(F.desc("similarity"), "new")
    return (
        headings.join(alike, ["old", "new"], "left")
        .withColumn("similarity", F.round(F.coalesce("share", F.lit(0.0)), 6))
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .select("missing_header", "suggested_header", "similarity")
    )


def explain_missing_headers(earlier: DataFrame, delivered: DataFrame, headers: Sequence[str]) -> None:
    """Raise ``MissingHeaderError`` with a suggestion for every absent header; do nothing if none is."""
    if missing_headers(delivered.columns, headers):
        found = header_suggestions(earlier, delivered, headers).orderBy("missing_header").collect()
        named = ", ".join(f"{r.missing_header!r} may be {r.suggested_header!r} ({r.similarity:.0%} alike)" for r in found)
        raise MissingHeaderError(f"headers are absent; by their content, {named}")
