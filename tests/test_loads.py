"""Window loads: one scheduled window alone, and retries that replace only
their own batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.jobs import loads
from encore.plans import dimensions as dims
from encore.plans import facts, windows
from encore.session import new_output_dir
from encore.sources import raw
from encore.sources.raw import LINEAGE
from helpers import assert_same


def test_single_scheduled_window(spark, small_root):
    runs = raw.load_runs(spark, small_root).where(F.col("run_id") == 20)
    paths = loads.run_hourly_loads(spark, small_root, runs=runs)
    got = windows.read_batches(spark, paths["songplays"]).select(
        "playid", "start_time", "userid", "level", "songid", "artistid", "sessionid", "location", "user_agent")
    sql = loads.HOURLY_STAR_LOAD_SQL.replace("FROM load_runs WHERE kind = 'hourly'",
                                             "FROM load_runs WHERE kind = 'hourly' AND run_id = 20")
    assert_same(got, small_root, sql)
    log = spark.read.parquet(paths["run_log"]).collect()
    assert [(r.run_id, r.fact_rows) for r in log] == [(20, got.count())]


def test_each_run_has_its_own_counts_and_checks(spark, tmp_path):
    # made-up landed tables: one clean hour, one in which a listener changes level, one without events, and a retry
    hour, start = 3_600_000, 1709251200000
    log = [(start + k * 60_000, "7", "free" if k < 2 else "paid", k) for k in range(2)] \
        + [(start + hour + k, "7", ("free", "paid")[k], 10 + k) for k in range(2)]
    lines = spark.createDataFrame([(ts, user, level, n) for ts, user, level, n in log],
                                  "ts long, userId string, level string, src_line int").selectExpr(
        "'NextSong' page", "'S' song", "'A' artist", "1.4D length", "*", "3 sessionId", "'' location", "'' userAgent",
        "'F' firstName", "'L' lastName", "'F' gender", "'f' src_file")
    lines.unionByName(lines).write.parquet(f"{tmp_path}/activity_log.parquet")  # the file is listed twice
    spark.sql("""SELECT 'S1' song_id, 'S' title, 'R1' artist_id, 'A' artist_name, 2000 year, 1.2D duration, '' artist_location,
        1D artist_latitude, 1D artist_longitude, 1 num_songs, 'g' src_file, 1 src_line, current_timestamp() arrived_at""") \
        .write.parquet(f"{tmp_path}/song_records.parquet")
    spark.range(4).selectExpr(
        "id run_id", f"timestamp_millis({start} + {hour} * least(id, 2)) window_start",
        f"timestamp_millis({start} + {hour} * (least(id, 2) + 1)) window_end", "timestamp_seconds(id) requested_at",
        "'hourly' kind", "1 attempt").write.parquet(f"{tmp_path}/load_runs.parquet")
    spark.createDataFrame(
        [(1, "songplays", "not_empty", None, None, None), (2, "users", "unique", "user_id", None, None),
         (3, "songplays", "references", "song_id", "songs", "song_id"), (4, "songs", "not_null", "song_id", None, None)],
        "rule_id long, table_name string, check_name string, column_name string, ref_table string, ref_column string") \
        .write.parquet(f"{tmp_path}/quality_rules.parquet")
    found = loads.hourly_load_log(spark, str(tmp_path)).orderBy("run_id").collect()
    assert [tuple(r) for r in found] == [
        (0, 2, 2, 0, 0, "", "passed"), (1, 2, 2, 0, 1, "2", "failed"), (2, 0, 0, 0, 1, "1", "failed"), (3, 0, 0, 0, 1, "1", "failed")]


def test_retry_replaces_only_its_batch(spark, small_root):
    records, log = raw.song_records(spark, small_root), raw.activity_log(spark, small_root)
    plays = facts.play_lines(log, ["page", "song", "artist", "length", "ts", "userId", "level", "sessionId",
                                   "location", "userAgent", *LINEAGE])
    chosen = windows.latest_runs(raw.load_runs(spark, small_root), "hourly")
    fact = windows.hourly_fact(plays, facts.stage_song_keys(records), chosen)
    path = new_output_dir(spark, "batches")
    windows.append_batches(fact, path)
    before = windows.read_batches(spark, path).count()
    one = chosen.orderBy("window_start").limit(1)
    retry = windows.hourly_fact(plays, facts.stage_song_keys(records), one)
    windows.append_batches(retry, path)
    windows.append_batches(retry, path)
    after = windows.read_batches(spark, path)
    assert after.count() == before
    assert after.select("batch").distinct().count() == fact.select("load_window").distinct().count()


def test_batches_get_their_ids_where_they_are_written(spark, small_root):
    plays = facts.play_lines(raw.activity_log(spark, small_root))
    chosen = windows.latest_runs(raw.load_runs(spark, small_root), "hourly")
    fact = windows.hourly_fact(plays, facts.stage_song_keys(raw.song_records(spark, small_root)), chosen)
    path = windows.append_batches(fact.drop("playid"), new_output_dir(spark, "batches"))
    columns = ["load_window", "sessionid", "start_time", "playid"]
    stored = windows.read_batches(spark, path).select(*columns)
    assert not stored.isEmpty() and stored.exceptAll(fact.select(*columns)).isEmpty()


def test_calendar_of_a_play_is_copied_to_its_fact_rows(spark):
    events = spark.createDataFrame(
        [("NextSong", 7, "free", 1, None, None, "A", "f", 1), ("NextSong", 8, "paid", 2, None, None, "B", "f", 2)],
        "page string, user_id int, level string, session_id int, location string, user_agent string, artist_name string, "
        "src_file string, src_line int").withColumn("ts", F.lit("2024-03-03 05:00:00").cast("timestamp_ntz"))
    songs = spark.createDataFrame([("S1", "R", "A", "s", 1), ("S2", "R", "A", "s", 2), ("S3", "R", "C", "s", 3)],
                                  "song_id string, artist_id string, artist_name string, src_file string, src_line int")
    fact = facts.songplays_by_artist(events, songs, dims.calendar_row("start_time", "sun0")[1:])
    time = dims.time_from_fact(fact, "mon0")  # the fact's own weekdays count
    assert sorted((r.time_id, r.hour, r.day, r.week, r.month, r.year, r.weekday) for r in time.collect()) \
        == [(0, 5, 3, 9, 3, 2024, 0), (1, 5, 3, 9, 3, 2024, 0)]
    assert time.columns == dims.time_from_fact(fact.drop("hour")).columns
