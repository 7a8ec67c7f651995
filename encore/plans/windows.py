"""Loads driven by requested time windows: hourly fact batches, backfills and
dimension merges.

A window is half-open, [window_start, window_end), on event time.  Lines are
attached to windows with an equi-join on the hour bucket followed by the exact
range test, so the join never compares every line with every window.  A
retried window is computed again from the same input and replaces only its own
batch, so the latest run of each window decides what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import sinks
from encore.functions import hash_key, round_to_scale, whole_number
from encore.operators.matching import store_joined
from encore.operators.merge import insert_if_absent, last_per_key, upsert
from encore.operators.sequence import HOUR_MS
from encore.plans import facts
from encore.sources.raw import LINEAGE

HOURLY_COLUMNS = ["load_window", "playid", "start_time", "userid", "level", "songid", "artistid", "sessionid",
                  "location", "user_agent"]


def latest_runs(runs: DataFrame, kind: str) -> DataFrame:
    """The last requested run of every window of ``kind``."""
    chosen = runs.where(F.col("kind") == kind).select(
        "run_id", "window_start", "window_end", "requested_at",
        F.struct("requested_at", "run_id").alias("_order"))
    return last_per_key(chosen, ["window_start", "window_end"], F.col("_order")).drop("_order")


def attach_windows(rows: DataFrame, windows: DataFrame, ts_ms: str = "ts") -> DataFrame:
    """Pair each row with every window whose [start, end) holds its epoch-ms time.

    Windows are expanded to the hour buckets they cover (one per hour of a
    window) and joined on the bucket; the exact bounds are then tested.
    """
    w = windows.select("*", F.unix_millis("window_start").alias("_lo"), F.unix_millis("window_end").alias("_hi"))
    buckets = w.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("_lo") / HOUR_MS), F.floor((F.col("_hi") - 1) / HOUR_MS))))
    r = rows.where(F.col(ts_ms).isNotNull()).withColumn("_bucket", F.floor(F.col(ts_ms) / HOUR_MS))
    joined = r.join(buckets, "_bucket").where((F.col(ts_ms) >= F.col("_lo")) & (F.col(ts_ms) < F.col("_hi")))
    return joined.drop("_bucket", "_lo", "_hi")


def hourly_fact(play_rows: DataFrame, song_keys: DataFrame, windows: DataFrame) -> DataFrame:
    """The fact rows of every window: plays in the window left-matched to staged
    songs on title, artist name and rounded length, with hashed ids."""
    in_window = attach_windows(play_rows, windows.select("run_id", "window_start", "window_end"))
    in_window = in_window.withColumnRenamed("window_start", "_keep_load_window")
    fact = facts.songplays_left(in_window, song_keys)
    return fact.withColumnRenamed("_keep_load_window", "load_window").select(*HOURLY_COLUMNS)


def store_fact(fact: DataFrame) -> DataFrame:
    """Store the rows of :func:`hourly_fact` and read them back.  Hashed ids hardly compress,
    so they are worked out again when read."""
    stored = store_joined(fact.drop("playid"), "hourly-fact")
    return stored.withColumn("playid", hash_key("sessionid", "start_time")).select(*HOURLY_COLUMNS)


# Stored layout of the batch-partitioned fact (partition columns last).
BATCH_FACT_SCHEMA = (
    "load_window timestamp, playid string, start_time timestamp_ntz, userid int, level string, songid string, "
    "artistid string, sessionid int, location string, user_agent string, year int, month int, batch string"
)


def read_batches(spark, path: str) -> DataFrame:
    """The batch-partitioned fact; typed even when no window had any play."""
    return spark.read.schema(BATCH_FACT_SCHEMA).parquet(path)


def with_batch_partition(fact: DataFrame) -> DataFrame:
    """Partition columns for the fact: year and month of the window, and the batch."""
    return fact.withColumns({
        "year": F.year("load_window"), "month": F.month("load_window"),
        # Minutes since the epoch: unique per window in every session time zone.
        "batch": F.floor(F.unix_millis("load_window") / 60_000).cast("string"),
    })


def append_batches(fact: DataFrame, path: str) -> str:
    """Write fact batches partitioned by (year, month, batch); with dynamic
    overwrite a batch written again replaces only its own folder.  A batch is one
    window's plays, which one task writes.  Their hashed ids hardly compress, so they are
    worked out where they are written instead of being shuffled."""
    spread = sinks.spread_for_write(with_batch_partition(fact.drop("playid")), ["year", "month", "batch"], splits=1)
    (spread.withColumn("playid", hash_key("sessionid", "start_time")).write
     .mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "batch").parquet(path))
    return path


def pipeline_dimensions(plays: DataFrame, records: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Dimensions rebuilt by the hourly load: for each window the distinct users of its plays
    and one time row per fact row (Sunday = 0), and the distinct songs and artists of all
    records, with lengths and coordinates as whole numbers."""
    users = plays.select(
        F.col("window_start").alias("load_window"), whole_number("userId").alias("userid"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level") \
        .where(F.col("userid").isNotNull()).distinct()
    songs = records.select(F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"), "year",
                           round_to_scale("duration").alias("duration")).where(F.col("songid").isNotNull()).distinct()
    artists = records.select(F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
                             F.col("artist_location").alias("location"),
                             round_to_scale("artist_latitude").alias("lattitude"),
                             round_to_scale("artist_longitude").alias("longitude")).where(F.col("artistid").isNotNull()).distinct()
    time = fact.select("load_window", "start_time", F.hour("start_time").alias("hour"), F.dayofmonth("start_time").alias("day"),
                       F.weekofyear("start_time").alias("week"), F.month("start_time").alias("month"),
                       F.year("start_time").alias("year"),
                       (F.dayofweek("start_time") - 1).cast("string").alias("weekday"))
    return {"users": users, "songs": songs, "artists": artists, "time": time}


def run_log(runs: DataFrame, events: DataFrame, fact: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per run (run_id, load_window): its staged events, loaded and unmatched fact
    rows, failed checks with their rules, and status."""
    staged = events.groupBy(F.col("window_start").alias("load_window")).agg(F.count("*").alias("staged_events"))
    loaded = fact.groupBy("load_window").agg(F.count("*").alias("fact_rows"),
                                             F.count_if(F.col("songid").isNull()).alias("unmatched_rows"))
    failed = checks.where(~F.col("passed")).groupBy("run_id").agg(F.sort_array(F.collect_list("rule_id")).alias("rules"))
    rules = F.coalesce("rules", F.array().cast("array<int>"))
    return runs.join(staged, "load_window", "left").join(loaded, "load_window", "left").join(failed, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("staged_events", "fact_rows", "unmatched_rows")],
        F.size(rules).cast("bigint").alias("failed_checks"),
        F.array_join(rules.cast("array<string>"), ",").alias("failed_rules"),
        F.when(F.size(rules) > 0, "failed").otherwise("passed").alias("status"))


# Quality rules name the keyed star's columns; the hourly star spells some differently.
HOURLY_COLUMN_NAMES = {
    "songplays": {"songplay_id": "playid", "user_id": "userid", "song_id": "songid", "artist_id": "artistid"},
    "users": {"user_id": "userid"},
    "songs": {"song_id": "songid", "artist_id": "artistid"},
    "artists": {"artist_id": "artistid"},
    "time": {},
}


def keyed_names(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rename hourly-star columns to the names the quality rules use."""
    out = {}
    for name, df in tables.items():
        renames = {v: k for k, v in HOURLY_COLUMN_NAMES.get(name, {}).items()}
        out[name] = df.withColumnsRenamed(renames) if renames else df
    return out


def users_in_windows(log: DataFrame, windows: DataFrame) -> DataFrame:
    """Valid plays of the windows as user rows carrying their play order."""
    rows = facts.play_lines(log, ["page", "ts", "userId", "firstName", "lastName", "gender", "level",
                                  "arrived_at", *LINEAGE])
    uid = whole_number("userId")
    valid = rows.where(uid.isNotNull() & F.col("level").isNotNull())
    in_window = attach_windows(valid, windows)
    extra = [c for c in windows.columns if c.startswith("_")]
    return in_window.select(uid.alias("user_id"), F.col("firstName").alias("first_name"),
                            F.col("lastName").alias("last_name"), "gender", "level",
                            F.struct("ts", "arrived_at", "src_file", "src_line").alias("_order"), *extra)


def load_dimension(current: DataFrame, batch: DataFrame, mode: str, key: list[str] | None = None) -> DataFrame:
    """Combine a dimension with a batch: ``replace`` keeps only the batch,
    ``append`` adds its rows, ``merge`` upserts (last row by ``_order`` wins)
    and ``insert`` adds only new keys (first row wins)."""
    if mode == "replace":
        return batch
    if mode == "append":
        return current.unionByName(batch)
    if mode == "merge":
        return upsert(current, batch, key, F.col("_order"))
    if mode == "insert":
        return insert_if_absent(current, batch, key, F.col("_order"))
    raise ValueError(f"unknown load mode {mode!r}")


def day_groups(windows: DataFrame, days: int) -> DataFrame:
    """Number windows into groups of ``days`` consecutive days of window start."""
    first = F.min(F.to_date("window_start")).over(Window.partitionBy(F.lit(1)))
    return windows.withColumn("_group", F.floor(F.datediff(F.to_date("window_start"), first) / days))
