"""Window-driven loads: the hourly star load, fact batch reloads, dimension
merges and interval backfills, all steered by the ``load_runs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import sinks
from encore.functions import epoch_ms_to_timestamp, whole_number
from encore.operators.quality import quality_report
from encore.plans import facts, windows
from encore.plans.staging import stage_songs
from encore.session import materialize, new_output_dir
from encore.sources import raw
from encore.sources.raw import LINEAGE

_HOURLY_SQL = """
runs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end
                                              ORDER BY requested_at DESC, run_id DESC) AS rn
                 FROM load_runs WHERE kind = 'hourly') WHERE rn = 1
), songs AS (
  SELECT title, artist_name, CAST(duration AS DECIMAL(18,0)) AS d, song_id, artist_id
  FROM (SELECT DISTINCT ON (src_file, src_line) * FROM song_records)
), plays AS (
  SELECT p.*, r.window_start AS load_window
  FROM (SELECT DISTINCT ON (src_file, src_line) * FROM activity_log WHERE page = 'NextSong') p
  JOIN runs r ON epoch_ms(p.ts) >= CAST(r.window_start AS TIMESTAMP) AND epoch_ms(p.ts) < CAST(r.window_end AS TIMESTAMP)
), fact AS (
  SELECT load_window, md5(CAST(p.sessionId AS VARCHAR) || strftime(to_timestamp(p.ts // 1000)::TIMESTAMP, '%Y-%m-%d %H:%M:%S')) AS playid,
    to_timestamp(p.ts // 1000)::TIMESTAMP AS start_time,
    CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS userid,
    p.level, s.song_id AS songid, s.artist_id AS artistid, p.sessionId AS sessionid, p.location,
    p.userAgent AS user_agent
  FROM plays p LEFT JOIN songs s
    ON p.song = s.title AND p.artist = s.artist_name AND CAST(p.length AS DECIMAL(18,0)) = s.d
)"""

HOURLY_STAR_LOAD_SQL = "WITH " + _HOURLY_SQL.strip() + """
SELECT playid, start_time, userid, level, songid, artistid, sessionid, location, user_agent FROM fact
WHERE playid IS NOT NULL AND start_time IS NOT NULL AND userid IS NOT NULL
"""

FACT_BATCH_RELOAD_SQL = "WITH " + _HOURLY_SQL.strip() + """
SELECT load_window, playid, start_time, userid, songid, artistid, sessionid FROM fact
"""

# Every checked column's values as text, by window; NULL windows belong to all of them.
HOURLY_LOAD_LOG_SQL = "WITH " + _HOURLY_SQL.strip() + """
, loaded AS (SELECT * FROM fact WHERE playid IS NOT NULL AND start_time IS NOT NULL AND userid IS NOT NULL
), users AS (
  SELECT DISTINCT load_window, TRY_CAST(userId AS INTEGER) AS id, firstName, lastName, gender, level FROM plays
  WHERE regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), song_rows AS (
  SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) FROM song_records WHERE song_id IS NOT NULL
), artist_rows AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, CAST(artist_latitude AS DECIMAL(18,0)), CAST(artist_longitude AS DECIMAL(18,0))
  FROM song_records WHERE artist_id IS NOT NULL
), cells(w, t, c, v) AS (
  SELECT load_window, 'songplays', unnest(['songplay_id', 'start_time', 'user_id', 'song_id', 'artist_id']),
    unnest([playid, start_time::VARCHAR, userid::VARCHAR, songid, artistid]) FROM loaded
  UNION ALL SELECT load_window, 'time', 'start_time', start_time::VARCHAR FROM loaded
  UNION ALL SELECT load_window, 'users', unnest(['user_id', 'level']), unnest([id::VARCHAR, level]) FROM users
  UNION ALL SELECT r.window_start, 'songs', unnest(['song_id', 'artist_id']), unnest([song_id, artist_id]) FROM song_rows, runs r
  UNION ALL SELECT r.window_start, 'artists', 'artist_id', artist_id FROM artist_rows, runs r
), counted AS (SELECT w, t, c, v, count(*) AS n FROM cells GROUP BY ALL
), failed AS (
  SELECT r.window_start AS w, q.rule_id FROM runs r CROSS JOIN quality_rules q
  WHERE CASE q.check_name
    WHEN 'not_empty' THEN NOT EXISTS (FROM counted x WHERE x.w = r.window_start AND x.t = q.table_name)
    WHEN 'not_null' THEN EXISTS (FROM counted x WHERE x.w = r.window_start AND x.t = q.table_name AND x.c = q.column_name AND v IS NULL)
    WHEN 'unique' THEN EXISTS (FROM counted x WHERE x.w = r.window_start AND x.t = q.table_name AND x.c = q.column_name
                               AND v IS NOT NULL AND n > 1)
    ELSE EXISTS (FROM counted x WHERE x.w = r.window_start AND x.t = q.table_name AND x.c = q.column_name AND v IS NOT NULL
      AND NOT EXISTS (FROM counted y WHERE y.w = x.w AND y.t = q.ref_table AND y.c = q.ref_column AND y.v = x.v)) END
), staged AS (
  SELECT r.window_start AS w, count(*) AS n FROM (SELECT DISTINCT src_file, src_line, ts FROM activity_log) l JOIN runs r
    ON epoch_ms(l.ts) >= CAST(r.window_start AS TIMESTAMP) AND epoch_ms(l.ts) < CAST(r.window_end AS TIMESTAMP) GROUP BY 1
), sums AS (SELECT load_window AS w, count(*) AS n, count(*) FILTER (WHERE songid IS NULL) AS missed FROM loaded GROUP BY 1
), faults AS (SELECT w, count(*) AS n, string_agg(rule_id::VARCHAR, ',' ORDER BY rule_id) AS rules FROM failed GROUP BY 1)
SELECT r.run_id, coalesce(staged.n, 0) AS staged_events, coalesce(sums.n, 0) AS fact_rows, coalesce(missed, 0) AS unmatched_rows,
  coalesce(faults.n, 0) AS failed_checks, coalesce(rules, '') AS failed_rules, if(faults.n > 0, 'failed', 'passed') AS status
FROM load_runs r LEFT JOIN staged ON staged.w = r.window_start LEFT JOIN sums ON sums.w = r.window_start
LEFT JOIN faults ON faults.w = r.window_start WHERE r.kind = 'hourly'
"""

DIMENSION_MERGE_LOAD_SQL = """
WITH runs AS (SELECT DISTINCT window_start, window_end FROM load_runs WHERE kind = 'hourly'),
p AS (
  SELECT DISTINCT ON (src_file, src_line) * FROM activity_log
  WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
    AND level IS NOT NULL AND ts IS NOT NULL
), w AS (SELECT DISTINCT p.* FROM p JOIN runs r
         ON epoch_ms(p.ts) >= CAST(r.window_start AS TIMESTAMP) AND epoch_ms(p.ts) < CAST(r.window_end AS TIMESTAMP))
SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(userId AS INTEGER)
                               ORDER BY ts DESC, arrived_at DESC, src_file DESC, src_line DESC) AS rn FROM w)
WHERE rn = 1
"""

INTERVAL_BACKFILL_SQL = """
SELECT r.run_id, l.src_file, l.src_line, epoch_ms(l.ts) AS start_time, l.page,
  CASE WHEN regexp_full_match(l.userId, '[0-9]+') THEN TRY_CAST(l.userId AS INTEGER) END AS user_id,
  l.sessionId AS session_id
FROM (SELECT DISTINCT ON (src_file, src_line) * FROM activity_log) l
JOIN load_runs r ON r.kind = 'backfill' AND epoch_ms(l.ts) >= CAST(r.window_start AS TIMESTAMP)
  AND epoch_ms(l.ts) < CAST(r.window_end AS TIMESTAMP)
"""


def run_hourly_loads(spark: SparkSession, root: str, runs: DataFrame | None = None,
                     folder: str | None = None) -> dict[str, str]:
    """Run requested hourly loads into ``folder``.

    All requested runs are processed set-wise in one pass; the latest run of
    each window decides its batch, exactly as running them one after the other
    in requested_at order would.  Passing a one-row ``runs`` frame runs a single
    scheduled window.  A run stages the log lines of its window and all songs, appends
    its fact batch, rebuilds the dimensions and checks the quality rules on its own
    tables.  Each check's result and each run's counts and status are stored; the fact
    rows of failed runs stay.
    """
    folder = folder or new_output_dir(spark, "hourly-star")
    records, log = raw.distinct_lines(raw.song_records(spark, root)), raw.activity_log(spark, root)
    requested = (runs if runs is not None else raw.load_runs(spark, root)).where(F.col("kind") == "hourly")
    chosen = windows.latest_runs(requested, "hourly")
    paths = {"staging_songs": sinks.write_parquet(stage_songs(records), f"{folder}/staging_songs")}
    lines = raw.distinct_lines(log.select("page", "song", "artist", "length", "ts", "userId", "level", "sessionId", "location",
                                          "userAgent", "firstName", "lastName", "gender", *LINEAGE))
    events = materialize(windows.attach_windows(lines, chosen.select("run_id", "window_start", "window_end")), "hourly-events")
    plays = raw.plays(events)
    # The star's fact needs its keys: plays without a session or a listener are not loaded.
    fact = windows.store_fact(windows.hourly_fact(plays.drop("run_id", "window_start", "window_end"), facts.stage_song_keys(records),
                                                  chosen).dropna(subset=["sessionid", "start_time", "userid"]))
    paths["songplays"] = windows.append_batches(fact, f"{folder}/songplays")
    tables = {"songplays": fact}
    for name, df in windows.pipeline_dimensions(plays, records, fact).items():
        paths[name] = sinks.write_parquet(df, f"{folder}/{name}")
        tables[name] = spark.read.parquet(paths[name])
    hours = requested.select("run_id", F.col("window_start").alias("load_window"))
    checks = quality_report(windows.keyed_names(tables), raw.quality_rules(spark, root), "load_window",
                            hours.select("load_window").distinct())
    paths["quality_report"] = sinks.write_parquet(hours.join(checks, "load_window").drop("load_window"), f"{folder}/quality_report")
    paths["run_log"] = sinks.write_parquet(
        windows.run_log(hours, events, fact, spark.read.parquet(paths["quality_report"])), f"{folder}/run_log")
    return paths


def hourly_load_log(spark: SparkSession, root: str) -> DataFrame:
    """What every requested hourly run staged and loaded, which checks failed, and its status."""
    return spark.read.parquet(run_hourly_loads(spark, root)["run_log"])


def hourly_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Run every requested hourly load; returns the final fact as stored."""
    paths = run_hourly_loads(spark, root)
    return windows.read_batches(spark, paths["songplays"]).select(
        "playid", "start_time", "userid", "level", "songid", "artistid", "sessionid", "location", "user_agent")


def fact_batch_reload(spark: SparkSession, root: str) -> DataFrame:
    """Append every hourly window's fact rows as its own batch, then apply the
    retried windows again; a retry replaces only its own batch folder."""
    folder = new_output_dir(spark, "fact-batches")
    records, log = raw.song_records(spark, root), raw.activity_log(spark, root)
    requested = raw.load_runs(spark, root).where(F.col("kind") == "hourly")
    song_keys = facts.stage_song_keys(records)
    plays = facts.play_lines(log, ["page", "song", "artist", "length", "ts", "userId", "level",
                                   "sessionId", "location", "userAgent", *LINEAGE])
    fact = windows.store_fact(windows.hourly_fact(plays, song_keys, windows.latest_runs(requested, "hourly")))
    path = f"{folder}/songplays"
    # First attempts, then the retries: each retry rewrites only its own window.
    firsts = requested.where(F.col("attempt") == 1).select("window_start").distinct()
    retried = requested.where(F.col("attempt") > 1).select("window_start").distinct()
    for done in [firsts, retried]:
        windows.append_batches(fact.join(done.withColumnRenamed("window_start", "load_window"), "load_window",
                                         "left_semi"), path)
    return windows.read_batches(spark, path).select("load_window", "playid", "start_time", "userid", "songid",
                                                    "artistid", "sessionid")


def dimension_merge_load(spark: SparkSession, root: str, days_per_batch: int = 7) -> DataFrame:
    """Merge each window's users into the users dimension, last play wins.

    Windows are merged in groups of ``days_per_batch`` days in requested order;
    each merged version goes to a new folder.  The ordering columns are kept
    with the rows, so a retried window merged again changes nothing."""
    log = raw.activity_log(spark, root)
    chosen = windows.latest_runs(raw.load_runs(spark, root), "hourly")
    grouped = windows.day_groups(chosen, days_per_batch)
    rows = materialize(windows.users_in_windows(log, grouped.select("window_start", "window_end", "_group")),
                       "window-users")
    groups = [r["_group"] for r in rows.select("_group").distinct().orderBy("_group").collect()]
    current = spark.createDataFrame([], "user_id int, first_name string, last_name string, gender string, "
                                        "level string, _order struct<ts:bigint,arrived_at:timestamp,"
                                        "src_file:string,src_line:int>")
    for g in groups:
        batch = rows.where(F.col("_group") == g).drop("_group")
        merged = windows.load_dimension(current, batch, "merge", ["user_id"])
        current = spark.read.parquet(sinks.write_parquet(merged, new_output_dir(spark, f"users-v{g}")))
    return current.drop("_order")


def interval_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stage the log lines of each backfill window (songs staged whole); the
    staged events of a window overwrite that window's folder only."""
    folder = new_output_dir(spark, "backfill")
    records, log = raw.song_records(spark, root), raw.activity_log(spark, root)
    sinks.write_parquet(stage_songs(records), f"{folder}/staging_songs")
    runs = raw.load_runs(spark, root).where(F.col("kind") == "backfill").select("run_id", "window_start",
                                                                                   "window_end")
    lines = raw.distinct_lines(log.select(*LINEAGE, "ts", "page", "userId", "sessionId"))
    staged = windows.attach_windows(lines, runs).select(
        "run_id", *LINEAGE, epoch_ms_to_timestamp("ts").alias("start_time"), "page",
        whole_number("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.floor(F.unix_millis("window_start") / 60_000).cast("string").alias("window"))
    (sinks.spread_for_write(staged, ["window"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window").parquet(f"{folder}/staging_events"))
    stored = ("run_id bigint, src_file string, src_line int, start_time timestamp_ntz, page string, user_id int, "
              "session_id int, window string")
    return spark.read.schema(stored).parquet(f"{folder}/staging_events").select(
        "run_id", *LINEAGE, "start_time", "page", "user_id", "session_id")
