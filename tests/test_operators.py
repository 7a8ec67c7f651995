"""Skew-safe ordered operators, dense ids and connected components, checked
against brute-force Python on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.operators import matching
from encore.operators.graph import connected_components
from encore.operators.sequence import ms_bucket, sessionize, with_previous


def _events(seed=5, users=4, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot user, bursts and long gaps, some equal times
        u = 0 if rng.random() < 0.5 else rng.randrange(1, users)
        t = rng.choice([rng.randrange(0, 10 * 3_600_000), rng.randrange(0, 40) * 900_000])
        rows.append((u, t, i))
    return rows


def test_sessionize_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "user_id int, ts long, id int")
    got = {r.id: r.session_start for r in sessionize(df, ["user_id"], "ts", 1_800_000).collect()}
    want = {}
    for u in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == u), key=lambda r: r[1])
        start, prev = None, None
        for _, t, i in mine:
            if prev is None or t - prev > 1_800_000:
                start = t
            want[i] = start
            prev = t
    assert got == want


def test_with_previous_crosses_bucket_borders(spark):
    rows = [(1, t, t) for t in [10, 3_600_010, 7_300_000, 7_300_001]]
    df = spark.createDataFrame(rows, "k int, ts long, v long")
    out = {r.ts: r.prev_v for r in with_previous(df, ["k"], ["ts"], ms_bucket("ts"), ["v"]).collect()}
    assert out == {10: None, 3_600_010: 10, 7_300_000: 3_600_010, 7_300_001: 7_300_000}


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_components_of_a_long_shuffled_path(spark):
    ids = list(range(3000))
    random.Random(5).shuffle(ids)
    path = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    found = connected_components(path).collect()
    assert len(found) == 3000 and {r.component for r in found} == {0}


def test_all_pairs_of_busy_keys(spark, monkeypatch):
    monkeypatch.setattr(matching, "PAIRS_TOGETHER", 50)
    monkeypatch.setattr(matching, "LEFT_ROWS_TOGETHER", 5)
    left = spark.createDataFrame([("a" if i % 3 else "b", i) for i in range(60)] + [("c", 60), (None, 61)], "k string, i int")
    right = spark.createDataFrame([("a", j) for j in range(20)] + [("b", 20), ("d", 21), (None, 22)], "k2 string, j int")
    pairs = matching.join_all_pairs(left, right, "k", "k2")
    want = [("a", i, j) for i in range(60) if i % 3 for j in range(20)] + [("b", i, 20) for i in range(0, 60, 3)]
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(want)
    busy = pairs.where("k = 'a'").groupBy(F.spark_partition_id()).count().collect()
    assert len(busy) > 1  # one task does not make all pairs of a key
