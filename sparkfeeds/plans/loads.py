"""Full refreshes of the planning tables from their feeds.

``project_feed`` turns a raw feed (all-text columns, from a CSV export or a landed
Parquet table) into the target table's business columns with one ``select``: no
shuffle, no Python on the data path. ``load_feed`` adds ``row_id`` and publishes the
result atomically through ``overwrite_table``.

``refresh_all`` runs the six reference loads in their fixed order and, on request, the
forecast load. It stops at the first failure: tables already refreshed keep their new
rows, later ones keep their old rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfeeds import feeds, schemas
from sparkfeeds.feeds import FeedSpec
from sparkfeeds.functions import cleaning
from sparkfeeds.operators.columns import drop_unnamed, load_time, quoted, resolve_headers
from sparkfeeds.operators.digest import rows_digest
from sparkfeeds.operators.tables import WriteResult, conform_to_table, overwrite_table, table_exists
from sparkfeeds.plans.renamed_headers import explain_missing_headers

DEFAULT_SCHEMA = "planning"


def database_for(env: str, schema_name: str = DEFAULT_SCHEMA, catalog: str | None = None) -> str:
    """The database holding one environment's tables, e.g. ``planning_dev``, in a catalog if one is named."""
    if not env:
        raise ValueError("an environment name is required")
    return f"{catalog}.{schema_name}_{env}" if catalog else f"{schema_name}_{env}"


def _rule_expr(
    rule: feeds.ColumnRule, headers: Mapping[str, str], spec: FeedSpec, loaded_at: Column, dtype: T.DataType
) -> Column:
    if rule.kind == "null":
        return F.lit(None).cast(dtype)
    if rule.kind == "tag":
        return F.lit(spec.source_tag)
    if rule.kind == "loaded_at":
        return loaded_at
    source = quoted(headers[rule.source])
    words, strict = spec.missing_words, spec.strict
    if rule.kind == "text":
        return cleaning.clean(source, words)
    if rule.kind == "decimal":
        return cleaning.to_decimal(source, dtype.precision, dtype.scale, strict, words)
    if rule.kind == "bigint":
        return cleaning.to_bigint(source, strict, words)
    if rule.kind == "double":
        return cleaning.to_double(source, strict, words)
    if rule.kind == "timestamp":
        return cleaning.to_timestamp_utc(source, strict, words)
    raise ValueError(f"unknown column rule {rule.kind!r}")


def project_feed(
    raw: DataFrame,
    spec: FeedSpec,
    loaded_at: datetime | str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The target table's business columns for every feed row, repeats kept.

    Unnamed columns are dropped first; every mapped header must be present (matched
    ignoring case), else ``MissingHeaderError`` is raised before anything runs.
    ``keep`` passes extra feed columns (such as ``source_file``) through in front.
    """
    df = drop_unnamed(raw)
    headers = resolve_headers(df.columns, spec.mapped_headers)
    types = {f.name: f.dataType for f in schemas.TABLE_SCHEMAS[spec.table].fields}
    stamp = load_time(loaded_at)
    mapped = df.select(
        *(quoted(k) for k in keep),
        *(_rule_expr(r, headers, spec, stamp, types[r.target]).alias(r.target) for r in spec.rules),
    )
    if keep:
        return mapped
    return conform_to_table(mapped, schemas.target_schema(spec.table, with_row_id=False))


def load_feed(
    raw: DataFrame,
    spec: FeedSpec,
    database: str,
    loaded_at: datetime | str | None = None,
    allow_empty: bool = False,
    earlier: DataFrame | None = None,
) -> WriteResult:
    """Project a feed and replace its target table in one step.

    If headers are absent the load fails before it writes; given an ``earlier`` delivery, the
    error names the columns that they were probably renamed to.
    """
    if earlier is not None:
        explain_missing_headers(drop_unnamed(earlier), drop_unnamed(raw), spec.mapped_headers)
    body = project_feed(raw, spec, loaded_at)
    name = f"{database}.{spec.table}"
    return overwrite_table(body, name, schemas.TABLE_SCHEMAS[spec.table], allow_empty=allow_empty)


def refresh_all(
    spark: SparkSession,
    feed_frames: Mapping[str, DataFrame | Callable[[], DataFrame]],
    env: str,
    loaded_at: datetime | str | None = None,
    with_forecast: bool = False,
    schema_name: str = DEFAULT_SCHEMA,
    catalog: str | None = None,
) -> DataFrame:
    """Refresh the tables of one environment in fixed order.

    ``feed_frames`` maps feed names (``uom_feed``, ``product_detail_feed``, ...) to raw
    frames, or to callables that open them. All inputs are opened before the first table is
    written, so a missing file leaves every table as it was; a missing header stops the run
    at its own load. Returns one row per table written: table_name, rows_written.
    """
    database = database_for(env, schema_name, catalog)
    specs = feeds.REFRESH_ORDER + ((feeds.FORECAST,) if with_forecast else ())
    sources = [feed_frames[spec.name] for spec in specs]
    opened = [source() if callable(source) else source for source in sources]
    written: list[tuple[str, int]] = []
    for spec, raw in zip(specs, opened):
        result = load_feed(raw, spec, database, loaded_at)
        written.append((spec.table, result.rows))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def refresh_changed_feeds(
    spark: SparkSession,
    feed_frames: Mapping[str, DataFrame | Callable[[], DataFrame]],
    env: str,
    loaded_at: datetime | str | None = None,
    schema_name: str = DEFAULT_SCHEMA,
    catalog: str | None = None,
) -> DataFrame:
    """Refresh only the tables, forecast included, whose feed would give them other rows.

    What a load would write is compared with the table itself, but for ``row_id`` and the load
    time, so nothing has to be remembered between runs. The order of rows doesn't matter. An
    unchanged table keeps its rows, ids and load time. Returns table_name, refreshed and rows.
    """
    database = database_for(env, schema_name, catalog)
    specs = (*feeds.REFRESH_ORDER, feeds.FORECAST)
    sources = [feed_frames[spec.name] for spec in specs]
    opened = [source() if callable(source) else source for source in sources]
    done: list[tuple[str, bool, int]] = []
    for spec, raw in zip(specs, opened):
        name = f"{database}.{spec.table}"
        stamps = {rule.target for rule in spec.rules if rule.kind == "loaded_at"}
        compared = [f.name for f in schemas.TABLE_SCHEMAS[spec.table].fields if f.name not in {"row_id", *stamps}]
        current = rows_digest(spark.table(name), compared) if table_exists(spark, name) else None
        if current == rows_digest(project_feed(raw, spec), compared):
            done.append((spec.table, False, current[0]))
        else:
            done.append((spec.table, True, load_feed(raw, spec, database, loaded_at).rows))
    return spark.createDataFrame(done, "table_name string, refreshed boolean, rows bigint")


def feeds_from_config(spark: SparkSession, config: Mapping, env: str) -> dict[str, Callable[[], DataFrame]]:
    """Resolve export file locations from a configuration and read them as CSV feeds.

    ``config`` holds ``root`` (a URI that may contain ``{env}``; ``prd`` is spelled
    ``prod`` there, as the export directories are), ``directory`` and the file keys of
    ``sparkfeeds.feeds``. Every key is checked before anything is read. ``options`` may map
    a file key to reader options of that file: ``sep`` (a tab, say), ``encoding``, and
    ``multiline``, which can be off where no field holds a line break; that spares a look at
    every quote.
    """
    from sparkfeeds.sources.csv_feed import read_feed

    if not env:
        raise ValueError("an environment name is required")
    needed = ["root", "directory", *(spec.file_key for spec in feeds.ALL_FEEDS)]
    missing = [k for k in needed if k not in config]
    if missing:
        raise ValueError(f"configuration keys {missing} are missing")
    directory_env = "prod" if env == "prd" else env
    root = config["root"].rstrip("/").format(env=env)
    directory = config["directory"].strip("/").format(env=directory_env)
    resolved = {}
    for spec in feeds.ALL_FEEDS:
        path = f"{root}/{directory}/{config[spec.file_key]}"
        options = {"sep": spec.separator, **config.get("options", {}).get(spec.file_key, {})}
        resolved[spec.name] = partial(read_feed, spark, path, **options)
    return resolved


# Reference SQL (DuckDB, feed tables as views) restating each load's rows. row_id and the
# load time cannot be restated; they come out NULL here and are checked separately.


def load_sql(spec: FeedSpec) -> str:
    from sparkfeeds.functions import sql_text

    types = {f.name: f.dataType for f in schemas.TABLE_SCHEMAS[spec.table].fields}
    by_target = {r.target: r for r in spec.rules}
    convert = {
        "text": sql_text.clean,
        "decimal": sql_text.decimal,
        "bigint": sql_text.bigint,
        "double": sql_text.double,
        "timestamp": sql_text.timestamp,
    }
    duck_type = {"bigint": "BIGINT", "string": "VARCHAR", "timestamp": "TIMESTAMP", "double": "DOUBLE"}
    exprs = []
    for name, dtype in types.items():
        rule = by_target.get(name)
        if rule is not None and rule.kind == "tag":
            exprs.append(f"'{spec.source_tag}' AS {name}")
        elif rule is not None and rule.kind in convert:
            exprs.append(f'{convert[rule.kind](chr(34) + rule.source + chr(34))} AS {name}')
        else:
            exprs.append(f"NULL::{duck_type.get(dtype.simpleString(), 'VARCHAR')} AS {name}")
    return f"SELECT {', '.join(exprs)} FROM {spec.name}"


LOAD_UOM_CONVERSION_SQL = load_sql(feeds.UOM)
LOAD_PRODUCTS_SQL = load_sql(feeds.PRODUCT_DETAIL)
LOAD_COUNTRY_SQL = load_sql(feeds.LOCATION)
LOAD_REMAP_RULES_SQL = load_sql(feeds.REMAP)
LOAD_MASTER_PRODUCT_SQL = load_sql(feeds.SKU_MASTER)
LOAD_FUTURE_ACTUALS_SQL = load_sql(feeds.OPEN_ORDERS)
LOAD_FORECAST_SQL = load_sql(feeds.FORECAST)
