"""Totals and counts along reporting lines equal those found by walking every way up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidemark.operators.hierarchy import added_up, counted_below, doubled_links, loop_members, merged_loops


def reachable(links: set[tuple[str, str]]) -> dict[str, set[str]]:
    """All ancestors of every node."""
    parents = defaultdict(set)
    for node, parent in links:
        parents[node].add(parent)
    found = {}
    for node in {n for link in links for n in link}:
        seen, waiting = set(), list(parents[node])
        while waiting:
            if (at := waiting.pop()) not in seen:
                seen.add(at)
                waiting += parents[at]
        found[node] = seen
    return found


@pytest.mark.parametrize("seed", range(4))
def test_counts_below_equal_a_walk(spark, seed):
    draw = random.Random(seed)
    names = [f"n{i:02}" for i in range(40)]
    links = {(node, draw.choice(names)) for node in names if draw.random() < 0.9}
    links |= {(draw.choice(names), draw.choice(names)) for _ in range([0, 2, 6, 15][seed])}  # people with several managers
    links |= {(f"c{i:03}", f"c{i + 1:03}") for i in range(70)}  # a long chain
    members = {name for name in names if draw.random() < 0.7} | {f"c{i:03}" for i in range(0, 70, 3)}
    above = reachable(links)
    expected = {node: sum(node in above.get(m, ()) and m != node for m in members) for node in above}
    got = counted_below(spark.createDataFrame(sorted(links), "node string, parent string"),
                        spark.createDataFrame([(m,) for m in sorted(members)], "node string")).collect()
    assert {r.node: r.below for r in got} == {node: n for node, n in expected.items() if any(node in link for link in links if link[0] != link[1])}


def test_loops_are_found_and_merged(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "d"), ("f", "f"), ("g", "h"), ("h", "i"), ("x", "y"), ("y", "x")]
    links = spark.createDataFrame(pairs, "node string, parent string")
    assert {tuple(r) for r in loop_members(links).collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")}
    nodes = links.select("node").union(links.select("parent")).distinct()
    between, _ = merged_loops(links, nodes)
    assert {tuple(r) for r in between.collect()} == {("d", "a"), ("e", "d"), ("g", "h"), ("h", "i")}


def test_sums_run_up_a_deep_chain(spark):
    links = spark.range(300).selectExpr("id AS node", "id + 1 AS parent")
    values = spark.range(301).selectExpr("id AS node", "id % 2 AS year", "1L AS n", "IF(id = 5, NULL, id) AS amount")
    got = {(r.node, r.year): (r.n, r.amount) for r in added_up(values, doubled_links(links), ["year"]).collect()}
    for top in (0, 1, 150, 300):
        for year in (0, 1):
            below = [i for i in range(top + 1) if i % 2 == year]
            if below:
                assert got[top, year] == (len(below), sum(i for i in below if i != 5))
