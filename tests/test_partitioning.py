"""Results, generated ids included, do not depend on how rows are partitioned."""

from __future__ import annotations

from encore.plans import dimensions as dims
from encore.plans import facts
from encore.sources import raw


def _with_partitions(spark, n, build):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return sorted(build().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_keyed_fact_and_time_ids_are_repeatable(spark, small_root):
    def fact():
        records, log = raw.song_records(spark, small_root), raw.activity_log(spark, small_root)
        kept, _ = facts.songplays_strict(facts.play_lines(log), facts.track_catalog(records))
        return kept

    def time():
        return dims.time_from_plays(raw.activity_log(spark, small_root).repartition(7))

    for build in (fact, time):
        assert _with_partitions(spark, 3, build) == _with_partitions(spark, 13, build)


def test_last_wins_does_not_depend_on_partitioning(spark, small_root):
    def users():
        return dims.users_latest(raw.activity_log(spark, small_root).repartition(5))

    assert _with_partitions(spark, 2, users) == _with_partitions(spark, 11, users)
