"""Approximate jobs stay within their stated error against exact answers;
sampling keeps the promised proportions; models train and score sensibly."""

from __future__ import annotations

import math

import numpy as np

from encore.jobs import approx
from helpers import duck

LINES = "(SELECT DISTINCT ON (src_file, src_line) * FROM activity_log)"


def test_heavy_hitters_bounds(spark, data_root):
    got = {(r.song, r.artist): r.estimated_plays for r in approx.approx_top_tracks(spark, data_root).collect()}
    con = duck(data_root)
    exact = {(s, a): n for s, a, n in con.execute(
        f"SELECT song, artist, count(*) FROM {LINES} WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1, 2"
    ).fetchall()}
    total = sum(exact.values())
    for track, n in exact.items():
        if n > 0.002 * total:
            assert track in got
        if n < 0.001 * total:
            assert track not in got
    for track, est in got.items():
        assert abs(est - exact[track]) <= 0.0005 * total


def test_distinct_listener_estimates(spark, data_root):
    got = {(r.song, r.artist): (r.estimated_listeners, r.plays)
           for r in approx.approx_listeners_per_song(spark, data_root).collect()}
    rows = duck(data_root).execute(approx.EXACT_LISTENERS_PER_SONG_SQL).fetchall()
    assert len(got) == len(rows)
    for song, artist, listeners, plays in rows:
        est, n = got[(song, artist)]
        assert n == plays
        assert abs(est - listeners) <= (2 if listeners < 40 else 0.05 * listeners)


def test_length_quantiles_rank_error(spark, data_root):
    con = duck(data_root)
    for r in approx.approx_length_quantiles(spark, data_root).collect():
        values = sorted(v for (v,) in con.execute(
            f"SELECT length FROM {LINES} WHERE page = 'NextSong' AND length IS NOT NULL AND level = ?",
            [r.level]).fetchall())
        n = len(values)
        assert r.plays == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_stratified_sample_sizes(spark, data_root):
    sample = approx.page_stratified_sample(spark, data_root)
    got = {}
    for r in sample.collect():
        got[r.page] = got.get(r.page, 0) + 1
    assert sample.count() == sample.select("src_file", "src_line").distinct().count()
    sizes = dict(duck(data_root).execute(f"SELECT page, count(*) FROM {LINES} GROUP BY 1").fetchall())
    for page, n in sizes.items():
        if n < 1000:
            assert got.get(page, 0) == n
        else:
            assert abs(got.get(page, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
