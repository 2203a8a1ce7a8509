"""SKU master, remapping-rule and data-quality jobs against their reference SQL or brute force."""

from __future__ import annotations

import pytest
from support import DATA_DIRS, assert_matches_sql, duck

from sparkfeeds import jobs
from sparkfeeds.plans import master, remap


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_sku_master_upsert(spark, data_dir):
    env = f"up{DATA_DIRS.index(data_dir)}"
    assert_matches_sql(jobs.sku_master_upsert(spark, data_dir, env=env), master.SKU_MASTER_UPSERT_SQL, data_dir)
    # Merging the same exports again changes nothing.
    assert_matches_sql(jobs.sku_master_upsert(spark, data_dir, env=env), master.SKU_MASTER_UPSERT_SQL, data_dir)


def _effective_rules(data_dir):
    clean = lambda c: remap.sql_text.clean(f"mprep_{c}")
    cols = ", ".join(f"{clean(c)} AS {c}" for c in (*remap.SOURCE, *remap.TARGET))
    _, rows = duck(f"SELECT line_no, {cols} FROM remap_feed", data_dir)
    best = {}
    for line_no, *values in rows:
        src, tgt = tuple(values[:3]), tuple(values[3:])
        if src not in best or line_no > best[src][0]:
            best[src] = (line_no, tgt)
    return {s: t for s, (_, t) in best.items()}


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_remap_chain_resolution_against_walk(spark, data_dir):
    rules = _effective_rules(data_dir)
    expected = {}
    for src in rules:
        seen, cur, hops, cycle = {src}, src, 0, False
        while cur in rules and rules[cur] != cur:
            cur = rules[cur]
            hops += 1
            if cur in seen:
                cycle = True
                break
            seen.add(cur)
        expected[src] = (None, None, None, None, True) if cycle else (*cur, hops, False)
    got = {
        (r.country_src, r.product_name_src, r.sku_src): (
            r.country_final, r.product_name_final, r.sku_final, r.hops, r.in_cycle
        )
        for r in jobs.remap_chain_resolution(spark, data_dir).collect()
    }
    assert got == expected


@pytest.mark.parametrize("data_dir", DATA_DIRS)
def test_remap_families_against_union_find(spark, data_dir):
    _, rows = duck(
        f"SELECT {remap.sql_text.clean('mprep_sku_src')}, {remap.sql_text.clean('mprep_sku_target')} FROM remap_feed",
        data_dir,
    )
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in rows:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        for node in group:
            expected[node] = (smallest, len(group))
    got = {r.sku: (r.family, r.family_size) for r in jobs.remap_families(spark, data_dir).collect()}
    assert got == expected


def test_feed_schema_check_reports_unmapped_and_unnamed_headers(spark):
    from support import SF_MAIN

    rows = {(r.table_name, r.column_name): r.status for r in jobs.feed_schema_check(spark, SF_MAIN).collect()}
    assert rows[("uom_feed", "Unnamed_6")] == "unnamed"
    assert rows[("uom_feed", "mu_uom_src")] == "extra"
    assert rows[("product_detail_feed", "mpd_brand")] == "extra"
    assert rows[("remap_feed", "mprep_key")] == "extra"
    assert rows[("open_order_feed", "source_file")] == "extra"
    assert not [k for k, v in rows.items() if v == "missing"]
