"""Reachability, components and PageRank against plain-Python versions of
the same definitions, on the regular tables and on small graphs built here."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from corvid import catalog
from corvid.operators import graph as g
from corvid.plans import graph


def python_links(values):
    edges = set()
    nodes = set()
    for v in values:
        fields = [f for f in v.strip(" ").split(" ") if f != ""]
        if not fields:
            continue
        nodes.update(fields)
        for dst in fields[1:]:
            edges.add((fields[0], dst))
    links = {tuple(sorted(e)) for e in edges if e[0] != e[1]}
    return nodes, edges, links


def python_hops(links, start):
    adj = defaultdict(set)
    for a, b in links:
        adj[a].add(b)
        adj[b].add(a)
    hops = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    return hops


def python_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for group in members.values():
        label = min(group)
        for n in group:
            out[n] = (label, len(group))
    return out


def python_pagerank(edges, d=0.85, rounds=1000):
    links = {e for e in edges if e[0] != e[1]}
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(int)
    for s, _ in links:
        out[s] += 1
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, t in links:
            new[t] += d * rank[s] / out[s]
        delta = max(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta < 1e-15:
            break
    return rank


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def graph_values(spark, tables):
    return [r[0] for r in spark.read.parquet(os.path.join(tables, "graph_lines.parquet")).collect()]


def test_hops_match_breadth_first_search(spark, tables, graph_values):
    _, _, links = python_links(graph_values)
    want = python_hops(links, "1")
    got = {r["id"]: r["hops"] for r in catalog.degrees_of_separation(spark, tables).collect()}
    assert got == want


def test_start_outside_every_link(spark):
    links = spark.createDataFrame([("a", "b")], "a string, b string")
    assert [tuple(r) for r in g.hops_from(spark, links, "zz").collect()] == [("zz", 0)]


def test_components_match_union_find(spark, tables, graph_values):
    nodes, _, links = python_links(graph_values)
    want = python_components(nodes, links)
    got = {r["id"]: (r["component"], r["component_size"])
           for r in catalog.connected_components(spark, tables).collect()}
    assert got == want


def test_components_of_a_small_graph(spark):
    lines = spark.createDataFrame([("c b",), ("b a",), ("x",), ("y y",), ("d e",), ("e d",)], "value string")
    got = {r["id"]: (r["component"], r["component_size"]) for r in graph.components(lines).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 1), "y": ("y", 1),
                   "d": ("d", 2), "e": ("d", 2)}


def test_pagerank_matches_power_iteration(spark, tables, graph_values):
    _, edges, _ = python_links(graph_values)
    want = python_pagerank(edges)
    got = {r["id"]: r["rank"] for r in catalog.graph_pagerank(spark, tables).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    worst = max(abs(got[v] - want[v]) / want[v] for v in want)
    assert worst < 1e-4


def test_pagerank_with_dangling_and_self_loops(spark):
    lines = spark.createDataFrame([("a b c",), ("b c",), ("c a",), ("d d",), ("e a",)], "value string")
    _, edges, _ = python_links(["a b c", "b c", "c a", "d d", "e a"])
    want = python_pagerank(edges)
    got = {r["id"]: r["rank"] for r in graph.ranks(lines).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-4


def test_pagerank_without_edges(spark):
    lines = spark.createDataFrame([("a",), ("b ",), ("",)], "value string")
    assert graph.ranks(lines).count() == 0
    loops = spark.createDataFrame([("a a",), ("b b",)], "value string")
    assert sorted(tuple(r) for r in graph.ranks(loops).collect()) == [("a", 0.5), ("b", 0.5)]


def test_components_of_a_long_chain(spark):
    # A path 000-001-...-199 listed in scrambled order, plus a second short path.
    ids = [f"{i:03d}" for i in range(200)]
    order = list(range(199))
    order = order[1::2] + order[::2]
    lines = [(f"{ids[i + 1]} {ids[i]}",) for i in order] + [("x y",), ("y z",)]
    got = {r["id"]: (r["component"], r["component_size"])
           for r in graph.components(spark.createDataFrame(lines, "value string")).collect()}
    assert got == {**{i: ("000", 200) for i in ids}, "x": ("x", 3), "y": ("x", 3), "z": ("x", 3)}


def test_components_of_a_badly_numbered_path(spark):
    """A path 0, n-1, ..., 1 settles in a few rounds, not one per node."""
    n = 400
    path = [0, *range(n - 1, 0, -1)]
    links = spark.createDataFrame(list(zip(path, path[1:])), "a bigint, b bigint")
    found, rounds = g.component_stars(links)
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(n)}
    assert rounds <= 15


def python_cores(links):
    neighbours = defaultdict(set)
    for a, b in links:
        neighbours[a].add(b)
        neighbours[b].add(a)
    degrees, cores, k = {n: len(other) for n, other in neighbours.items()}, {}, 0
    while neighbours:
        low = [n for n, other in neighbours.items() if len(other) <= k]
        if not low:
            k += 1
        for n in low:
            cores[n] = k
            for other in neighbours.pop(n):
                if other in neighbours:
                    neighbours[other].discard(n)
    return {n: (degrees[n], core) for n, core in cores.items()}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_core_numbers_match_peeling(spark, data_root, table):
    folder = os.path.join(data_root, table)
    values = [r["value"] for r in spark.read.parquet(os.path.join(folder, "graph_lines.parquet")).collect()]
    found = {r["id"]: (r["degree"], r["core"]) for r in catalog.graph_core_numbers(spark, folder).collect()}
    assert found == python_cores(python_links(values)[2])


def test_core_numbers_of_small_graphs(spark):
    lines = ["r1 r2", "r2 r3", "r3 r4 r4", "r4 r1", "p1 p2", "p2 p3 p1", "p3 p4", "p4 p5", "p5 p6", "a b c d", "b c d", "c d", "d e",
             "alone", "self self", ""]
    found = {r["id"]: r["core"] for r in graph.core_depths(spark.createDataFrame([(v,) for v in lines], "value string")).collect()}
    assert found == {**{f"r{k}": 2 for k in range(1, 5)}, **{f"p{k}": 1 for k in range(1, 7)},
                     "a": 3, "b": 3, "c": 3, "d": 3, "e": 1}
    assert graph.core_depths(spark.createDataFrame([], "value string")).collect() == []


@pytest.mark.parametrize("run", [
    lambda links, edges: g.pagerank(edges.select(F.col("src").alias("id")), edges, 0.1),
    lambda links, edges: g.core_numbers(links)], ids=["pagerank", "core_numbers"])
def test_rounds_hand_no_task_a_copy_of_all_nodes(spark, monkeypatch, capsys, run):
    save = g._Rounds.save
    monkeypatch.setattr(g._Rounds, "save", lambda self, df: df.explain() or save(self, df))
    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "1"), ("4", "1")], "src string, dst string")
    assert run(g.undirected_links(edges), edges).count() == 4
    last = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert last.count("SortMergeJoin") == 2 and "Broadcast" not in last


def test_core_numbers_deal_neighbours_estimates_once_a_round(spark, monkeypatch, capsys):
    save = g._Rounds.save
    monkeypatch.setattr(g._Rounds, "save", lambda self, df: df.explain() or save(self, df))
    links = spark.createDataFrame([("1", "2"), ("2", "3"), ("1", "3"), ("1", "4")], "a string, b string")
    assert {r["id"]: r["core"] for r in g.core_numbers(links).collect()} == {"1": 2, "2": 2, "3": 2, "4": 1}
    last = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    # Neighbours, their estimates, what each node is told, and the nodes.
    assert last.count("Exchange hashpartitioning") == 4


def test_core_numbers_of_hubs_with_several_lists(spark, monkeypatch):
    monkeypatch.setattr(g, "LIST_SIZE", 3)
    pairs = {(f"{a:02d}", f"{b:02d}") for a in range(30) for b in range(a + 1, 30) if a < 2 or (a * b) % 7 == 1}
    found = g.core_numbers(spark.createDataFrame(sorted(pairs), "a string, b string")).collect()
    assert {r["id"]: (r["degree"], r["core"]) for r in found} == python_cores(pairs)
