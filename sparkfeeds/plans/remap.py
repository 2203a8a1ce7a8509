"""Planner remapping rules: applying them, checking them and following their chains.

A rule moves demand from a source (country, product, SKU) to a target triple. Triples
use clean values, compared case-sensitively. Where a source has several rules, the one
with the greatest line_no applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.functions import sql_text
from sparkfeeds.functions.cleaning import clean
from sparkfeeds.operators.graph import connected_components, materialize, resolve_chains
from sparkfeeds.operators.latest import latest_per_key, null_safe_join_condition
from sparkfeeds.plans.records import location_by_code, order_records

SOURCE = ("country_src", "product_name_src", "sku_src")
TARGET = ("country_target", "product_name_target", "sku_target")


def rules(remap: DataFrame) -> DataFrame:
    """Cleaned rules with their line numbers."""
    return remap.select(
        "source_file",
        "line_no",
        *(clean(f"mprep_{c}").alias(c) for c in (*SOURCE, *TARGET)),
        clean("mprep_key").alias("mprep_key"),
    )


def effective_rules(remap: DataFrame) -> DataFrame:
    """One rule per source triple (NULL equal to NULL): the one with the greatest line_no."""
    return latest_per_key(rules(remap), SOURCE, ["line_no"], TARGET).drop("line_no")


def orders_remapped(orders: DataFrame, remap: DataFrame, location: DataFrame) -> DataFrame:
    """Open-order lines with their (country name, product, SKU) moved by the matching rule.

    One step only; a rule matches when its source triple equals the line's triple.
    """
    records = order_records(orders, fields=("country", "product", "partnumber"))
    places = location_by_code(location).select("code", "country_name")
    located = records.join(places, records.country == places.code, "left")
    active = effective_rules(remap)
    matched = located.join(
        active,
        (located.country_name == active.country_src)
        & (located.product == active.product_name_src)
        & (located.partnumber == active.sku_src),
        "left",
    )
    hit = F.col("sku_src").isNotNull() | F.col("country_src").isNotNull() | F.col("product_name_src").isNotNull()
    return matched.select(
        "source_file",
        "line_no",
        F.when(hit, F.col("country_target")).otherwise(F.col("country_name")).alias("country_name"),
        F.when(hit, F.col("product_name_target")).otherwise(F.col("product")).alias("product"),
        F.when(hit, F.col("sku_target")).otherwise(F.col("partnumber")).alias("partnumber"),
        hit.alias("remapped"),
    )


def remap_rule_conflicts(remap: DataFrame) -> DataFrame:
    """Sources mapped to two or more distinct targets, with the sorted targets."""
    grouped = rules(remap).groupBy(*SOURCE).agg(F.collect_set(F.struct(*TARGET)).alias("target_set"))
    return grouped.where(F.size("target_set") >= 2).select(
        *SOURCE,
        F.array_sort(
            F.transform(
                "target_set",
                lambda t: F.concat_ws(" | ", *(F.coalesce(t[p], F.lit("")) for p in TARGET)),
            )
        ).alias("targets"),
    )


def remap_key_check(remap: DataFrame) -> DataFrame:
    """Rules whose key differs from their three source fields joined by ' | '."""
    cleaned = rules(remap)
    expected = F.concat(
        F.col("country_src"), F.lit(" | "), F.col("product_name_src"), F.lit(" | "), F.col("sku_src")
    )
    return cleaned.select("source_file", "line_no", "mprep_key", expected.alias("expected")).where(
        ~F.col("mprep_key").eqNullSafe(F.col("expected"))
    )


def remap_chain_resolution(remap: DataFrame) -> DataFrame:
    """Follow every source through chained rules to its final triple, flagging cycles.

    Triples get integer ids once (checkpointed, so the ids are stable), then the chain
    walk is pointer doubling over ids.
    """
    active = effective_rules(remap)
    triples = (
        active.select(*(F.col(c).alias(f"t{i}") for i, c in enumerate(SOURCE)))
        .unionByName(active.select(*(F.col(c).alias(f"t{i}") for i, c in enumerate(TARGET))))
        .distinct()
    )
    ids = materialize(triples.withColumn("node", F.monotonically_increasing_id()))
    src_ids = ids.select(*(F.col(f"t{i}").alias(f"s{i}") for i in range(3)), F.col("node").alias("src_node"))
    tgt_ids = ids.select(*(F.col(f"t{i}").alias(f"d{i}") for i in range(3)), F.col("node").alias("dst_node"))
    with_src = active.join(src_ids, null_safe_join_condition(active, src_ids, list(zip(SOURCE, ["s0", "s1", "s2"]))))
    with_both = with_src.join(
        tgt_ids, null_safe_join_condition(with_src, tgt_ids, list(zip(TARGET, ["d0", "d1", "d2"])))
    )
    steps = with_both.where(F.col("src_node") != F.col("dst_node")).select(
        F.col("src_node").alias("node"), F.col("dst_node").alias("next")
    )
    walked = resolve_chains(steps, ids.select("node"))
    finals = ids.select(*(F.col(f"t{i}").alias(f"f{i}") for i in range(3)), F.col("node").alias("final_node"))
    sources = with_src.select(*SOURCE, F.col("src_node").alias("node"))
    resolved = sources.join(walked, "node").join(finals, F.col("final") == F.col("final_node"), "left")
    return resolved.select(
        F.col("country_src"),
        F.col("product_name_src"),
        F.col("sku_src"),
        F.col("f0").alias("country_final"),
        F.col("f1").alias("product_name_final"),
        F.col("f2").alias("sku_final"),
        F.col("hops").cast("int").alias("hops"),
        F.col("in_cycle"),
    )


def remap_families(remap: DataFrame) -> DataFrame:
    """SKUs linked directly or through chains of rules, grouped into families."""
    links = rules(remap).select(F.col("sku_src").alias("src"), F.col("sku_target").alias("dst"))
    components = connected_components(links)
    return components.select(
        F.col("node").alias("sku"), F.col("component").alias("family"), F.col("component_size").alias("family_size")
    )


def remap_rule_candidates(orders: DataFrame, location: DataFrame, remap: DataFrame) -> DataFrame:
    """SKU replacements that customers made in their orders and no remapping rule covers.

    A customer switched from one SKU of a product to another, in one country, when the other
    first appears in a later export than the last with the former. Orders are reduced to one
    row per customer and SKU before SKUs of the same customer, country and product are paired.
    """
    group = ["country_name", "product"]
    records = order_records(orders, fields=("country", "product", "partnumber", "customer_name"))
    used = records.groupBy("country", "product", "partnumber", "customer_name").agg(
        F.min("source_file").alias("first"), F.max("source_file").alias("last")
    )
    places = location_by_code(location).select("code", "country_name")
    spans = (
        used.join(places, used["country"] == places["code"])
        .where("country_name IS NOT NULL AND product IS NOT NULL AND partnumber IS NOT NULL")
        .where(~F.col("customer_name").rlike(r"^\?+$"))
        .groupBy(*group, "customer_name", F.col("partnumber").alias("sku"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    earlier = spans.select(*group, "customer_name", F.col("sku").alias("sku_from"), "last")
    later = spans.select(*group, "customer_name", F.col("sku").alias("sku_to"), "first")
    switches = (
        earlier.join(later, [*group, "customer_name"])
        .where(F.col("first") > F.col("last"))
        .groupBy(*group, "sku_from", "sku_to")
        .agg(F.count(F.lit(1)).alias("there"))
    )
    back = switches.select(
        *group, F.col("sku_to").alias("sku_from"), F.col("sku_from").alias("sku_to"), F.col("there").alias("back")
    )
    both_ways = (
        switches.unionByName(back, allowMissingColumns=True)
        .groupBy(*group, "sku_from", "sku_to")
        .agg(F.sum("there").alias("customers_switched"), F.coalesce(F.sum("back"), F.lit(0)).alias("customers_back"))
        .where(F.col("customers_switched").isNotNull())
    )
    customers = spans.groupBy(*group, F.col("sku").alias("sku_from")).agg(F.count(F.lit(1)).alias("customers_from"))
    covered = rules(remap).select(
        F.col("country_src").alias("country_name"),
        F.col("product_name_src").alias("product"),
        F.col("sku_src").alias("sku_from"),
    )
    return (
        both_ways.join(covered, [*group, "sku_from"], "left_anti")
        .join(customers, [*group, "sku_from"])
        .select(*group, "sku_from", "sku_to", "customers_switched", "customers_from", "customers_back")
    )


# Reference SQL (DuckDB, feed tables as views) restating each result above.

_C = sql_text.clean
_RULES_CTE = "rules AS (SELECT source_file, line_no, " + ", ".join(
    f"{_C('mprep_' + c)} AS {c}" for c in (*SOURCE, *TARGET, "key")
) + " FROM remap_feed)"

REMAP_RULE_CONFLICTS_SQL = f"""
WITH {_RULES_CTE}
SELECT country_src, product_name_src, sku_src,
       list_sort(list(DISTINCT coalesce(country_target, '') || ' | ' || coalesce(product_name_target, '')
                      || ' | ' || coalesce(sku_target, ''))) AS targets
FROM rules GROUP BY country_src, product_name_src, sku_src
HAVING count(DISTINCT row(country_target, product_name_target, sku_target)) >= 2
"""

REMAP_KEY_CHECK_SQL = f"""
WITH {_RULES_CTE}
SELECT source_file, line_no, key AS mprep_key,
       country_src || ' | ' || product_name_src || ' | ' || sku_src AS expected
FROM rules WHERE key IS DISTINCT FROM (country_src || ' | ' || product_name_src || ' | ' || sku_src)
"""

ORDERS_REMAPPED_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}, {sql_text.LOCATION_CTE}, {_RULES_CTE},
active AS (
  SELECT * FROM rules
  QUALIFY row_number() OVER (PARTITION BY country_src, product_name_src, sku_src ORDER BY line_no DESC) = 1
),
located AS (
  SELECT r.source_file, r.line_no, g.country_name, r.product, r.partnumber
  FROM records r LEFT JOIN location g ON r.country = g.code
)
SELECT l.source_file, l.line_no,
       CASE WHEN a.sku_src IS NOT NULL THEN a.country_target ELSE l.country_name END AS country_name,
       CASE WHEN a.sku_src IS NOT NULL THEN a.product_name_target ELSE l.product END AS product,
       CASE WHEN a.sku_src IS NOT NULL THEN a.sku_target ELSE l.partnumber END AS partnumber,
       a.sku_src IS NOT NULL AS remapped
FROM located l LEFT JOIN active a
  ON l.country_name = a.country_src AND l.product = a.product_name_src AND l.partnumber = a.sku_src
"""

REMAP_RULE_CANDIDATES_SQL = f"""
WITH {sql_text.ORDER_RECORDS_CTE}, {sql_text.LOCATION_CTE}, {_RULES_CTE},
spans AS (
  SELECT g.country_name, product, partnumber AS sku, customer_name, min(source_file) AS first, max(source_file) AS last
  FROM records r JOIN location g ON r.country = g.code
  WHERE g.country_name IS NOT NULL AND product IS NOT NULL AND partnumber IS NOT NULL
    AND customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[?]+')
  GROUP BY ALL
),
switches AS (
  SELECT a.country_name, a.product, a.sku AS sku_from, b.sku AS sku_to, count(*) AS customers
  FROM spans a JOIN spans b USING (country_name, product, customer_name) WHERE b.first > a.last GROUP BY ALL
)
SELECT country_name, product, sku_from, sku_to, customers AS customers_switched,
  (SELECT count(*) FROM spans p WHERE p.country_name = s.country_name AND p.product = s.product AND p.sku = s.sku_from)
    AS customers_from,
  coalesce((SELECT max(customers) FROM switches t WHERE t.country_name = s.country_name AND t.product = s.product
    AND t.sku_from = s.sku_to AND t.sku_to = s.sku_from), 0) AS customers_back
FROM switches s
WHERE NOT EXISTS (SELECT 1 FROM rules WHERE country_src = s.country_name AND product_name_src = s.product
  AND sku_src = s.sku_from)
"""


def forecast_remapped(forecast: DataFrame, remap: DataFrame) -> DataFrame:
    """The current forecast with the remapping rules applied to (country, product, SKU).

    A forecast row's triple is (level3, level7, level1); it matches a rule whose source
    triple is equal (case-sensitive, NULL never matching); the rule with the greatest
    line_no applies, one step only, as for open orders.
    """
    from sparkfeeds.plans.forecast import KEY, current_forecast, forecast_rows

    current = current_forecast(forecast_rows(forecast)).select(*KEY, "gil_total_dem_fcst")
    active = effective_rules(remap)
    matched = current.join(
        active,
        (current.level3 == active.country_src)
        & (current.level7 == active.product_name_src)
        & (current.level1 == active.sku_src),
        "left",
    )
    hit = F.col("sku_src").isNotNull()
    return matched.select(
        *KEY,
        F.when(hit, F.col("country_target")).otherwise(F.col("level3")).alias("country_name"),
        F.when(hit, F.col("product_name_target")).otherwise(F.col("level7")).alias("product"),
        F.when(hit, F.col("sku_target")).otherwise(F.col("level1")).alias("sku"),
        hit.alias("remapped"),
        "gil_total_dem_fcst",
    )


def _forecast_remapped_sql() -> str:
    from sparkfeeds.plans.forecast import CURRENT_FORECAST_CTE, KEY

    keys = ", ".join(f"c.{k}" for k in KEY)
    return f"""
WITH {CURRENT_FORECAST_CTE}, {_RULES_CTE},
active AS (
  SELECT * FROM rules
  QUALIFY row_number() OVER (PARTITION BY country_src, product_name_src, sku_src ORDER BY line_no DESC) = 1
)
SELECT {keys},
       CASE WHEN a.sku_src IS NOT NULL THEN a.country_target ELSE c.level3 END AS country_name,
       CASE WHEN a.sku_src IS NOT NULL THEN a.product_name_target ELSE c.level7 END AS product,
       CASE WHEN a.sku_src IS NOT NULL THEN a.sku_target ELSE c.level1 END AS sku,
       a.sku_src IS NOT NULL AS remapped,
       c.gil_total_dem_fcst
FROM current c LEFT JOIN active a
  ON c.level3 = a.country_src AND c.level7 = a.product_name_src AND c.level1 = a.sku_src
"""


FORECAST_REMAPPED_SQL = _forecast_remapped_sql()
