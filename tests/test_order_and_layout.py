"""Row order where a job promises one, layouts that jobs must write, and the
quality report's meaning."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from encore.jobs import analytics, lookups, star
from encore.operators.quality import QualityCheckFailed, enforce, quality_report


def test_sorted_outputs(spark, small_root):
    songs = [r.song_id for r in star.plays_by_song(spark, small_root).collect()]
    assert songs == sorted(songs)
    agents = [r.user_agent for r in star.plays_by_user_agent(spark, small_root).collect()]
    assert agents == sorted(a for a in agents if a is not None) + [a for a in agents if a is None]
    pages = [(r.events, r.page) for r in analytics.page_value_counts(spark, small_root).collect()]
    assert pages == sorted(pages, key=lambda p: (-p[0], p[1]))


def test_lookup_queries_in_key_order(spark, data_root):
    items = [r.item_in_session for r in lookups.session_playlist(spark, data_root).collect()]
    assert items == sorted(items)
    users = [r.user_id for r in lookups.song_listeners(spark, data_root).collect()]
    assert users == sorted(users) and len(users) == len(set(users))


def test_month_read_prunes_partitions(spark, small_root):
    files = star.month_partition_read(spark, small_root).select("_metadata.file_path").distinct().collect()
    assert files and all("/year=2024/month=3/" in f.file_path for f in files)
    df = star.month_partition_read(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year[^\]]*= 2024", plan)


def test_rejects_plus_fact_equal_all_plays(spark, small_root):
    fact = star.relational_star_load(spark, small_root).count()
    rejects = star.songplay_rejects(spark, small_root).count()
    plays = star.play_track_lookup(spark, small_root).count()
    assert fact + rejects == plays


def test_quality_report_and_gate(spark):
    # made-up tables: one duplicate key and one orphan
    parent = spark.createDataFrame([(1,), (1,)], "id int")
    child = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    rules = spark.createDataFrame(
        [(1, "p", "not_empty", None, None, None), (2, "p", "unique", "id", None, None),
         (3, "c", "references", "id", "p", "id"), (4, "c", "not_null", "id", None, None)],
        "rule_id long, table_name string, check_name string, column_name string, ref_table string, "
        "ref_column string")
    report = quality_report({"p": parent, "c": child}, rules)
    got = {r.rule_id: (r.observed, r.passed) for r in report.collect()}
    assert got == {1: (2, True), 2: (2, False), 3: (1, False), 4: (1, False)}
    try:
        enforce(report)
        raise AssertionError("a failing check must stop the run")
    except QualityCheckFailed:
        pass
    assert enforce(report.where(F.col("passed"))).count() == 1


def test_keyed_star_fact_references_its_dimensions(spark, small_root):
    report = star.star_quality_report(spark, small_root)
    rows = {(r.table_name, r.check_name, r.column_name): r for r in report.collect()}
    for column in ["song_id", "artist_id", "user_id"]:
        assert rows[("songplays", "references", column)].passed
    assert rows[("songplays", "unique", "songplay_id")].passed
    assert rows[("users", "unique", "user_id")].passed
