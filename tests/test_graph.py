"""Friendship-graph jobs against reference SQL or brute force in plain Python."""

import os
from collections import defaultdict

import duckdb
import pytest

from reviewhouse import jobs
from reviewhouse.plans import graph

from oracle import assert_same

SQL_CASES = {
    "friend_triangles": graph.FRIEND_TRIANGLES_SQL,
    "friend_recommendations": graph.FRIEND_RECOMMENDATIONS_SQL,
    "friend_degree_distribution": graph.FRIEND_DEGREE_DISTRIBUTION_SQL,
    "two_hop_reach": graph.TWO_HOP_REACH_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), SQL_CASES[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), SQL_CASES[name], odd_dir)


def _friend_rows(folder):
    return duckdb.sql(f"SELECT user_id, friend_id FROM read_parquet('{os.path.join(folder, 'friend.parquet')}')").fetchall()


def test_components_equal_union_find(spark, odd_dir):
    rows = _friend_rows(odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {n: min(members) for members in groups.values() for n in members}
    got = {r.user_id: r.component_id for r in jobs.friend_components(spark, odd_dir).collect()}
    assert got == expected


def test_pagerank_equals_power_iteration(spark, sf001):
    edges = {(a, b) for a, b in _friend_rows(sf001) if a != b}
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, targets in out.items():
            if not targets:
                continue
            share = rank[a] / len(targets)
            for b in targets:
                new[b] += 0.85 * share
        rank = new
    got = {r.user_id: r.rank for r in jobs.friend_pagerank(spark, sf001).collect()}
    assert set(got) == set(rank)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, r in rank.items():
        assert abs(got[v] - r) <= 1e-3 * r


def test_communities_cover_every_node(spark, sf001):
    rows = _friend_rows(sf001)
    nodes = {x for e in rows for x in e}
    got = jobs.friend_communities(spark, sf001).collect()
    assert {r.user_id for r in got} == nodes
    assert len(got) == len(nodes)
