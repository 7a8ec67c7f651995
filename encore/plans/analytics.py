"""Listening analytics over the activity log.

Every builder works on distinct (src_file, src_line) lines, filtered and
pruned before the de-duplicating shuffle.  Counts of distinct listeners are
computed in two aggregation levels (first per listener, then per group), each
combined on the map side, instead of DISTINCT aggregates that expand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import epoch_ms_to_timestamp, utc_day, weekday_number, whole_number
from encore.operators.sequence import ms_bucket, running_max, sessionize, with_previous
from encore.session import materialize
from encore.sources.raw import LINEAGE, distinct_lines

def is_play():
    """True for plays: page exactly 'NextSong'."""
    return F.col("page") == "NextSong"


def uid():
    """userId as an int when it is a whole number, else NULL."""
    return whole_number("userId")


def lines(log: DataFrame, columns: list[str], where=None) -> DataFrame:
    """Distinct lines with ``columns`` (plus lineage), optionally filtered first."""
    df = log.select(*LINEAGE, *[c for c in columns if c not in LINEAGE])
    if where is not None:
        df = df.where(where)
    return distinct_lines(df)


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: listeners active on any page, listeners who played, plays."""
    rows = lines(log, ["ts", "userId", "page"], F.col("ts").isNotNull()).select(
        utc_day("ts").alias("day"), uid().alias("user_id"), is_play().alias("is_play"))
    per_user = rows.groupBy("day", "user_id").agg(
        F.count_if("is_play").alias("plays"), F.max(F.col("is_play").cast("int")).alias("played"))
    return per_user.groupBy("day").agg(
        F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("played") == 1, F.col("user_id"))).alias("listeners"),
        F.sum("plays").cast("bigint").alias("plays"))


def level_mix_by_day(log: DataFrame) -> DataFrame:
    """Per UTC day and level: plays, distinct listeners and the share of plays."""
    rows = lines(log, ["ts", "level", "userId", "page"],
                 is_play() & F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        utc_day("ts").alias("day"), "level", uid().alias("user_id"))
    per_user = rows.groupBy("day", "level", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    mix = per_user.groupBy("day", "level").agg(F.sum("plays").cast("bigint").alias("plays"),
                                               F.count("user_id").alias("listeners"))
    day_total = F.sum("plays").over(Window.partitionBy("day"))
    return mix.withColumn("share", F.col("plays") / day_total)


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user_id, session_id): events, plays, distinct tracks, start, end, length."""
    rows = lines(log, ["ts", "sessionId", "userId", "page", "song", "artist"],
                 F.col("sessionId").isNotNull() & F.col("ts").isNotNull()).where(uid().isNotNull())
    summary = rows.groupBy(uid().alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_play()).alias("plays"),
        F.count_distinct(F.when(is_play(), F.struct("song", "artist"))).alias("tracks"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return summary.select("user_id", "session_id", "events", "plays", "tracks",
                          epoch_ms_to_timestamp("_first").alias("started_at"),
                          epoch_ms_to_timestamp("_last").alias("ended_at"),
                          (F.col("_last") - F.col("_first")).alias("length_ms"))


def listen_counts_by_user_song(log: DataFrame) -> DataFrame:
    """Plays per (listener, song, artist) with the first and last play time."""
    rows = lines(log, ["ts", "userId", "page", "song", "artist"], is_play() & F.col("song").isNotNull()) \
        .where(uid().isNotNull())
    counts = rows.groupBy(uid().alias("user_id"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return counts.select("user_id", "song", "artist", "plays",
                         epoch_ms_to_timestamp("_first").alias("first_played"),
                         epoch_ms_to_timestamp("_last").alias("last_played"))


def top_songs_per_day(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played (song, artist) tracks of each UTC day."""
    rows = lines(log, ["ts", "page", "song", "artist"],
                 is_play() & F.col("ts").isNotNull() & F.col("song").isNotNull())
    counts = rows.groupBy(utc_day("ts").alias("day"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(
        F.col("plays").desc(), F.col("song").asc(), F.col("artist").asc_nulls_last()))
    ranked = counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "song", "artist", "plays")


def top_artists_by_listeners(log: DataFrame, n: int = 20) -> DataFrame:
    """Artists ranked by distinct listeners, then plays, then name; top ``n``."""
    rows = lines(log, ["userId", "page", "artist"], is_play() & F.col("artist").isNotNull()).where(uid().isNotNull())
    per_user = rows.groupBy("artist", uid().alias("user_id")).agg(F.count(F.lit(1)).alias("plays"))
    per_artist = per_user.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners"),
                                                F.sum("plays").cast("bigint").alias("plays"))
    order = [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist").asc()]
    top = per_artist.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "artist", "listeners", "plays")


def inactivity_sessions(log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions rebuilt from event times: a gap of more than ``gap_ms`` starts one."""
    rows = lines(log, ["ts", "userId", "page"], F.col("ts").isNotNull()).where(uid().isNotNull()) \
        .select(uid().alias("user_id"), "ts", is_play().alias("is_play"))
    # The windows below read their input in several branches; parse it once.
    tagged = sessionize(materialize(rows, "activity"), ["user_id"], "ts", gap_ms)
    sessions = tagged.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).alias("events"), F.count_if("is_play").alias("plays"))
    return sessions.select("user_id", epoch_ms_to_timestamp("session_start").alias("session_start"),
                           epoch_ms_to_timestamp("_end").alias("session_end"), "events", "plays")


def user_level_history(log: DataFrame) -> DataFrame:
    """Each listener's level as validity intervals: one row per run of equal levels."""
    order = ["ts", "arrived_at", "src_file", "src_line"]
    rows = lines(log, ["ts", "userId", "level", "arrived_at"],
                 F.col("ts").isNotNull() & F.col("level").isNotNull()).where(uid().isNotNull()) \
        .select(uid().alias("user_id"), "level", *order)
    prev = materialize(with_previous(materialize(rows, "levels"), ["user_id"], order, ms_bucket("ts"), ["level"]),
                       "level-changes")
    marked = prev.withColumn("_start", F.when(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")),
                                              F.struct(*order)))
    runs = running_max(marked, ["user_id"], order, ms_bucket("ts"), "_start", "_run")
    per_run = materialize(runs.groupBy("user_id", "_run").agg(F.first("level").alias("level"),
                                                              F.count(F.lit(1)).alias("events")), "level-runs")
    per_run = per_run.select("user_id", "level", "events", "_run", F.col("_run.ts").alias("_from"))
    # Each run ends where the following run starts: link every run to its predecessor.
    prev = with_previous(per_run, ["user_id"], ["_run"], ms_bucket("_from"), ["_run"])
    links = prev.where(F.col("prev__run").isNotNull()).select(
        "user_id", F.col("prev__run").alias("_run"), F.col("_from").alias("_to"))
    history = per_run.join(links, ["user_id", "_run"], "left")
    return history.select("user_id", "level", epoch_ms_to_timestamp("_from").alias("valid_from"),
                          epoch_ms_to_timestamp("_to").alias("valid_to"), "events")


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Listeners who opened the upgrade page, then submitted, then played as paid."""
    pages = ["Upgrade", "Submit Upgrade", "NextSong"]
    rows = lines(log, ["ts", "userId", "page", "level"],
                 F.col("ts").isNotNull() & F.col("page").isin(pages)).where(uid().isNotNull()) \
        .select(uid().alias("user_id"), "ts", "page", "level")
    viewed = rows.where(F.col("page") == "Upgrade").groupBy("user_id").agg(F.min("ts").alias("viewed_at"))
    submits = rows.where(F.col("page") == "Submit Upgrade").join(viewed, "user_id") \
        .where(F.col("ts") >= F.col("viewed_at")).groupBy("user_id").agg(F.min("ts").alias("submitted_at"))
    paid = rows.where((F.col("page") == "NextSong") & (F.col("level") == "paid")).join(submits, "user_id") \
        .where(F.col("ts") > F.col("submitted_at")).select("user_id").distinct()
    counts = (viewed.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("step"), F.lit("viewed").alias("name"), "n")
              .unionByName(submits.agg(F.count(F.lit(1)).alias("n")).select(
                  F.lit(2).alias("step"), F.lit("submitted").alias("name"), "n"))
              .unionByName(paid.agg(F.count(F.lit(1)).alias("n")).select(
                  F.lit(3).alias("step"), F.lit("paid_play").alias("name"), "n")))
    first = F.max(F.when(F.col("step") == 1, F.col("n"))).over(Window.partitionBy(F.lit(1)))
    return counts.select(F.col("step").cast("int"), "name", F.col("n").alias("users"),
                         F.when(first > 0, F.col("n") / first).alias("rate"))


def churned_users(log: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: when, their level then, how many
    plays came before and on how many UTC days they were active until then."""
    rows = lines(log, ["ts", "userId", "page", "level"], F.col("ts").isNotNull()).where(uid().isNotNull()) \
        .select(uid().alias("user_id"), "ts", "page", "level", *LINEAGE)
    cancels = rows.where(F.col("page") == "Cancellation Confirmation").groupBy("user_id").agg(
        F.min("ts").alias("_at"), F.min_by("level", F.struct("ts", *LINEAGE)).alias("level"))
    history = rows.join(cancels.select("user_id", "_at"), "user_id")
    per_user = history.where(F.col("ts") <= F.col("_at")).groupBy("user_id").agg(
        F.count_if((F.col("page") == "NextSong") & (F.col("ts") < F.col("_at"))).alias("plays_before"),
        F.count_distinct(utc_day("ts")).alias("active_days"))
    return cancels.join(per_user, "user_id", "left").select(
        "user_id", epoch_ms_to_timestamp("_at").alias("cancelled_at"), "level",
        F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
        F.coalesce("active_days", F.lit(0)).alias("active_days"))


def next_song_transitions(log: DataFrame) -> DataFrame:
    """How often one track follows another within a listener's session."""
    rows = lines(log, ["userId", "sessionId", "itemInSession", "page", "song", "artist"],
                 is_play() & F.col("song").isNotNull() & F.col("sessionId").isNotNull()).where(uid().isNotNull()) \
        .select(uid().alias("user_id"), F.col("sessionId").alias("session_id"),
                F.col("itemInSession").alias("item"), "song", "artist", *LINEAGE)
    one = rows.groupBy("user_id", "session_id", "item").agg(
        F.min_by(F.struct("song", "artist"), F.struct(*LINEAGE)).alias("_t"))
    one = materialize(one.select("user_id", "session_id", "item", "_t.song", "_t.artist"), "session-plays")
    prev = with_previous(one, ["user_id", "session_id"], ["item"], F.floor(F.col("item") / 1000),
                         ["song", "artist"])
    return prev.where(F.col("prev_song").isNotNull()).groupBy(
        F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
        F.col("song").alias("to_song"), F.col("artist").alias("to_artist")).agg(
        F.count(F.lit(1)).alias("transitions"))


def plays_by_hour_weekday(log: DataFrame) -> DataFrame:
    """Plays per weekday (Monday = 0) and UTC hour, over every play with a time."""
    rows = lines(log, ["ts", "page"], is_play() & F.col("ts").isNotNull())
    start = epoch_ms_to_timestamp("ts")
    return rows.groupBy(weekday_number(start, "mon0").alias("weekday"), F.hour(start).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("plays"))


def page_value_counts(log: DataFrame) -> DataFrame:
    """Events per page, highest first."""
    rows = lines(log, ["page"], F.col("page").isNotNull())
    return rows.groupBy("page").agg(F.count(F.lit(1)).alias("events")) \
        .orderBy(F.col("events").desc(), F.col("page").asc())


def late_event_report(log: DataFrame, late_ms: int = 7_200_000) -> DataFrame:
    """Per UTC day of the event: lines, lines landing more than ``late_ms`` after
    their event time, and the largest lateness."""
    rows = lines(log, ["ts", "arrived_at"], F.col("ts").isNotNull())
    lateness = F.unix_millis("arrived_at") - F.col("ts")
    return rows.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(lateness > late_ms).alias("late_lines"),
        F.max(lateness).alias("max_lateness_ms"))
