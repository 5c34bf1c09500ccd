"""Index pages, registration lineages, the audit sample and the approximate reports."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.lineage import connected_components
from ledgerflow.plans import analyses
from ledgerflow.sources import listings
from ledgerflow.sources.tables import LandingTables

ROOT = "https://example.invalid/pda/"


def _page(links: list[str]) -> str:
    # A made-up index page with the usual traps around its links.
    anchors = "\n".join(f'<a href="{h}">{h}</a>' for h in links)
    return (
        "<html><head><script>var x = '<a href=\"1999/\">x</a>';</script></head><body>"
        '<!-- <a href="2031/">old</a> --><a name="top">top</a><pre>' + anchors + "</pre></body></html>"
    )


def _pages(spark, pages: dict[str, list[str]]):
    return spark.createDataFrame([(u, _page(l)) for u, l in pages.items()], "url string, html string")


def test_links_skip_comments_scripts_and_anchors_without_href(spark):
    html = "<A HREF='a.zip'>a</A><!-- <a href='c.zip'> --><script>'<a href=\"d.zip\">'</script><a id=x>n</a><a class=k href=\"b.zip\">b</a>"
    df = spark.createDataFrame([("p", html)], "url string, html string")
    assert [(r.position, r.href) for r in listings.listing_links(df).collect()] == [(1, "a.zip"), (2, "b.zip")]


def test_latest_year_ignores_odd_links(spark):
    pages = _pages(spark, {ROOT: ["../", "2024/", "2025/", "2024-old/", "2026"]})
    rows = listings.latest_year(pages).collect()
    assert [(r.ano, r.year_url) for r in rows] == [(2025, ROOT + "2025/")]


def test_latest_year_without_year_links(spark):
    assert listings.latest_year(_pages(spark, {ROOT: ["../", "x.pdf"]})).count() == 0


def test_latest_archives_walk_back_years(spark):
    pages = _pages(
        spark,
        {
            ROOT: ["2024/", "2025/"],
            ROOT + "2025/": ["../", "1T2025.zip", "leiame.txt"],
            ROOT + "2024/": ["1T2024.zip", "2T2024.zip", "3T2024.zip", "4T2024.zip"],
        },
    )
    rows = listings.latest_archives(pages, 3).orderBy("position").collect()
    assert [(r.position, r.file_name, r.ano, r.trimestre) for r in rows] == [
        (1, "1T2025.zip", "2025", "1T"),
        (2, "4T2024.zip", "2024", "4T"),
        (3, "3T2024.zip", "2024", "3T"),
    ]
    assert rows[0].url == ROOT + "2025/1T2025.zip"


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for node, group in edges:
        find(node)
        by_group.setdefault(group, []).append(node)
    for nodes in by_group.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[ra] = rb
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: min(ns, key=lambda s: (len(s), s)) for ns in comps.values() for n in ns}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    # Made-up registrations linked through shared IDs, with a chain and a hub.
    edges = [(str(rng.randint(1, 300)), f"g{rng.randint(1, 120)}") for _ in range(400)]
    edges += [(str(i), f"chain{i // 2}") for i in range(1000, 1040)] + [(str(i), "hub") for i in range(2000, 2050)]
    df = spark.createDataFrame(edges, "node string, group string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_audit_sample_is_reproducible_and_within_bounds(spark, data_dir):
    tables = LandingTables.read(spark, str(data_dir / "sf0.01"))
    lines = tables.ledger_lines.withColumn("_line", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    from ledgerflow.plans import etl

    files = etl.selected_files(tables.ledger_files, tables.ledger_lines, None)
    fact = etl.enrich_ledger(etl.consolidate_lines(lines, files, keep=["_line"]), etl.registry_dedup(tables.operators_raw), keep=["_line"])
    first = analyses.audit_sample(fact, 0.01, seed=7, row_id="_line")
    again = analyses.audit_sample(fact, 0.01, seed=7, row_id="_line")
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    kept = {(r.ano, r.trimestre): r["count"] for r in first.groupBy("ano", "trimestre").count().collect()}
    for r in fact.groupBy("ano", "trimestre").count().collect():
        n = r["count"]
        k = kept.get((r.ano, r.trimestre), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
