"""Steps that keep large tables from being shuffled whole or looked up twice."""

from __future__ import annotations

import re
from collections import Counter

from encore import sinks
from encore.jobs import listening
from encore.operators.quality import split_repeated
from encore.plans import facts, windows
from encore.sources import raw


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_split_repeated_keeps_only_recurring_rows_apart(spark):
    rows = [(1, "a", None), (2, "a", None), (3, None, "a"), (4, "b", "c"), (5, "b", "C")]
    single, repeated = split_repeated(spark.createDataFrame(rows, "id int, x string, y string"), ["x", "y"])
    assert {1, 2} <= {r.id for r in repeated.collect()}
    assert {4, 5} <= {r.id for r in single.collect()}
    assert sorted(single.union(repeated).collect()) == rows


def test_fact_and_rejects_share_one_track_lookup(spark, small_root):
    records, log = raw.song_records(spark, small_root), raw.activity_log(spark, small_root)
    fact, rejects = facts.songplays_strict(facts.play_lines(log), facts.track_catalog(records))
    assert "Join" not in plan_of(rejects)
    assert fact.count() + rejects.count() == facts.play_lines(log).count()


def test_cube_never_groups_by_pairs_of_listener_and_song(spark, small_root):
    plan = plan_of(listening.star_listening_cube(spark, small_root))
    assert not re.search(r"Aggregate \[[^\]]*user_id#\d+, song_id#", plan)


def test_hourly_fact_is_stored_without_its_hashed_ids(spark, small_root):
    records, log = raw.song_records(spark, small_root), raw.activity_log(spark, small_root)
    fact = windows.hourly_fact(facts.play_lines(log), facts.stage_song_keys(records),
                               windows.latest_runs(raw.load_runs(spark, small_root), "hourly"))
    stored = windows.store_fact(fact)
    assert "playid" not in spark.read.parquet(*stored.inputFiles()).columns
    assert Counter(stored.collect()) == Counter(fact.collect())


def test_recreated_tables_are_compressed_with_zstd(spark, tmp_path):
    paths = sinks.reset_tables(spark, "compressed_tables", {"t": "a int"}, str(tmp_path))
    sinks.insert_select(spark.range(3).selectExpr("cast(id as int) as a"), "compressed_tables.t")
    files = spark.read.parquet(paths["t"]).where("a >= 0")
    assert files.count() == 3 and any(name.endswith(".zstd.parquet") for name in files.inputFiles())
