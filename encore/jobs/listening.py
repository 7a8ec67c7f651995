"""Reports over listening behaviour, and upkeep of the stored listener data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import sinks
from encore.functions import epoch_ms_to_timestamp, exact_decimal, utc_day
from encore.jobs.dimensions import USERS_LATEST_SQL
from encore.jobs.star import CATALOG_SQL, unmatched_tracks
from encore.operators.sequence import HOUR_MS, ms_bucket, running_max, with_previous
from encore.plans import dimensions as dims
from encore.plans import facts
from encore.plans.analytics import is_play, lines, uid
from encore.session import materialize, new_output_dir
from encore.sources import raw
from encore.sources.raw import LINEAGE

_PLAYS_SQL = """
p AS (SELECT DISTINCT ON (src_file, src_line) *, TRY_CAST(userId AS INTEGER) AS uid FROM activity_log
      WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')
        AND TRY_CAST(userId AS INTEGER) IS NOT NULL)"""

ARTIST_DAILY_GROWTH_SQL = "WITH " + _PLAYS_SQL.strip() + """,
f AS (SELECT artist, uid, min(CAST(epoch_ms(ts) AS DATE)) AS first_day FROM p GROUP BY artist, uid)
SELECT artist, CAST(epoch_ms(ts) AS DATE) AS day,
  count(DISTINCT CASE WHEN CAST(epoch_ms(ts) AS DATE) = first_day THEN uid END),
  count(DISTINCT CASE WHEN CAST(epoch_ms(ts) AS DATE) > first_day THEN uid END)
FROM p JOIN f USING (artist, uid) GROUP BY ALL
"""

PEAK_CONCURRENT_LISTENERS_SQL = "WITH " + _PLAYS_SQL.strip() + """,
i AS (SELECT DISTINCT uid, ts * 100 AS s, ts * 100 + CAST(CAST(length AS DECIMAL(18,5)) * 100000 AS BIGINT) AS e
      FROM p WHERE length > 0),
m AS (SELECT s AS t FROM i UNION SELECT (s // 8640000000 + 1) * 8640000000 FROM i
      WHERE (s // 8640000000 + 1) * 8640000000 < e),
c AS (SELECT t, count(DISTINCT uid) AS n FROM m JOIN i ON s <= t AND t < e GROUP BY t)
SELECT CAST(epoch_ms(t // 100) AS DATE) AS day, n, epoch_ms(t // 100) FROM c
QUALIFY row_number() OVER (PARTITION BY CAST(epoch_ms(t // 100) AS DATE) ORDER BY n DESC, t) = 1
"""

SKIPPED_TRACKS_SQL = "WITH " + _PLAYS_SQL.strip() + """,
e AS (SELECT * FROM p WHERE sessionId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY uid, sessionId, itemInSession, ts ORDER BY src_file, src_line) = 1),
n AS (SELECT *, lead(ts) OVER (PARTITION BY uid, sessionId ORDER BY ts, itemInSession NULLS FIRST) AS following FROM e)
SELECT song, artist, count(*), count(*) FILTER (following - ts <= 30000),
  count(*) FILTER (following - ts <= 30000) / count(*)
FROM n WHERE song IS NOT NULL GROUP BY song, artist
"""

TRACK_FEEDBACK_SQL = """
WITH e AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS uid FROM activity_log
  WHERE page IN ('NextSong', 'Thumbs Up', 'Thumbs Down', 'Add to Playlist') AND ts IS NOT NULL
    AND sessionId IS NOT NULL AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER), sessionId, itemInSession, ts, page
                             ORDER BY src_file, src_line) = 1
), g AS (
  SELECT *, count(*) FILTER (page = 'NextSong') OVER (PARTITION BY uid, sessionId
            ORDER BY ts, itemInSession NULLS FIRST, page ROWS UNBOUNDED PRECEDING) AS play_no FROM e
), t AS (SELECT uid, sessionId, play_no, song, artist FROM g WHERE page = 'NextSong')
SELECT t.song, t.artist, count(*) FILTER (page = 'NextSong'), count(*) FILTER (page = 'Thumbs Up'),
  count(*) FILTER (page = 'Thumbs Down'), count(*) FILTER (page = 'Add to Playlist')
FROM g JOIN t USING (uid, sessionId, play_no) WHERE t.song IS NOT NULL GROUP BY t.song, t.artist
"""

USER_DIMENSION_SNAPSHOTS_SQL = "WITH " + _PLAYS_SQL.strip() + """,
d AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day FROM p WHERE level IS NOT NULL)
SELECT day, uid, firstName, lastName, gender, level FROM d JOIN p ON CAST(epoch_ms(ts) AS DATE) <= day
WHERE level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, uid ORDER BY ts DESC, arrived_at DESC, src_file DESC, src_line DESC) = 1
"""

STAR_LISTENING_CUBE_SQL = "WITH " + CATALOG_SQL.strip() + f""",
u AS (SELECT user_id, gender FROM ({USERS_LATEST_SQL.strip()})),
d AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, f.level, u.gender, f.user_id, f.song_id, s.duration
      FROM fact f LEFT JOIN u ON CAST(u.user_id AS VARCHAR) = f.user_id LEFT JOIN songs s ON s.song_id = f.song_id)
SELECT week_start, level, gender, grouping(week_start) = 1, grouping(level) = 1, grouping(gender) = 1,
  count(*), count(DISTINCT user_id), count(DISTINCT song_id), sum(duration)
FROM d GROUP BY CUBE (week_start, level, gender) HAVING count(*) > 0
"""

UNMATCHED_TRACK_REPAIR_SQL = "WITH " + CATALOG_SQL.strip() + r""",
m AS (SELECT song, artist, CAST(length AS DECIMAL(18,5)) AS length, count(*) AS plays
      FROM looked WHERE song_id IS NULL GROUP BY ALL)
SELECT m.song, m.artist, m.length, m.plays, c.song_id, c.artist_id, abs(m.length - c.duration)
FROM m LEFT JOIN catalog c ON lower(regexp_replace(m.song, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.title, '^\s+|\s+$', '', 'g'))
  AND lower(regexp_replace(m.artist, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.artist_name, '^\s+|\s+$', '', 'g'))
  AND abs(m.length - c.duration) <= 1
QUALIFY row_number() OVER (PARTITION BY m.song, m.artist, m.length ORDER BY abs(m.length - c.duration), c.song_id) = 1
"""

CANCELLED_LISTENER_ERASURE_SQL = """
WITH l AS (SELECT DISTINCT ON (src_file, src_line) *,
             CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS uid FROM activity_log),
e AS (SELECT *, coalesce(uid IN (SELECT uid FROM l WHERE page = 'Cancellation Confirmation' AND uid IS NOT NULL), false)
        AS gone FROM l)
SELECT src_file, src_line, arrived_at, artist, auth, CASE WHEN NOT gone THEN firstName END, CASE WHEN NOT gone THEN gender END,
  itemInSession, CASE WHEN NOT gone THEN lastName END, length, level, CASE WHEN NOT gone THEN location END, method, page,
  CASE WHEN NOT gone THEN registration END, sessionId, song, status, ts, userAgent, CASE WHEN gone THEN '' ELSE userId END
FROM e
"""


def artist_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """Listeners per artist and day who are new to the artist, and who return."""
    rows = raw.activity_log(spark, root, ["page", "artist", "ts", "userId"]) \
        .where(is_play() & F.col("artist").isNotNull() & F.col("ts").isNotNull() & uid().isNotNull())
    days = rows.select("artist", uid().alias("user_id"), utc_day("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("artist", "user_id"))
    return days.withColumn("first", first).groupBy("artist", "day").agg(
        F.count_if(F.col("day") == F.col("first")).alias("new_listeners"),
        F.count_if(F.col("day") > F.col("first")).alias("returning_listeners"))


def peak_concurrent_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Each day's largest number of people listening at once, and when it was first reached.

    Plays are cut at full hours, so every hour is counted on its own and neither a busy
    day nor a busy listener ends up in one task.  Times are in units of 10 microseconds,
    in which lengths are exact.
    """
    hour = HOUR_MS * 100
    rows = raw.activity_log(spark, root, ["page", "ts", "length", "userId"]) \
        .where(is_play() & F.col("ts").isNotNull() & (F.col("length") > 0) & uid().isNotNull())
    spans = rows.select(uid().alias("user_id"), (F.col("ts") * 100).alias("start"),
                        (F.col("ts") * 100 + (exact_decimal("length") * 100_000).cast("long")).alias("end")) \
        .where("end > start").distinct()
    cut = spans.select("*", F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour)))
                       .alias("hour")) \
        .select("user_id", "hour", F.greatest("start", F.col("hour") * hour).alias("start"),
                F.least("end", (F.col("hour") + 1) * hour).alias("end"))
    # Of each span only what the listener's earlier ones leave uncovered counts.
    earlier = Window.partitionBy("user_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    once = cut.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("end > start")
    changes = once.select("hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))).groupBy("hour", "at").agg(
            F.sum("change").alias("change"))
    counted = changes.withColumn("listeners", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))) \
        .where("listeners > 0")
    return counted.groupBy(utc_day(F.floor(F.col("at") / 100)).alias("day")).agg(
        F.max(F.struct("listeners", (-F.col("at")).alias("before"))).alias("peak")) \
        .select("day", F.col("peak.listeners").alias("peak_listeners"),
                epoch_ms_to_timestamp(F.floor(-F.col("peak.before") / 100)).alias("peak_at"))


def _session_events(log: DataFrame, pages: list[str]) -> DataFrame:
    """Events of listeners' sessions on some pages; redelivered ones count once."""
    rows = log.where(F.col("page").isin(pages) & F.col("ts").isNotNull() & F.col("sessionId").isNotNull()
                     & uid().isNotNull())
    events = rows.groupBy(uid().alias("user_id"), F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item"), "ts", "page") \
        .agg(F.min_by(F.struct("song", "artist"), F.struct(*LINEAGE)).alias("track"))
    return materialize(events.select("user_id", "session_id", "item", "ts", "page", "track.*"), "session-events")


def skipped_tracks(spark: SparkSession, root: str, within_ms: int = 30_000) -> DataFrame:
    """How often each track is skipped: the session's next play starts soon after it."""
    plays = _session_events(raw.activity_log(spark, root), ["NextSong"])
    ordered = with_previous(plays, ["user_id", "session_id"], ["ts", "item"], ms_bucket("ts"), ["song", "artist", "ts"])
    skipped = F.coalesce(F.col("ts") - F.col("prev_ts") <= within_ms, F.lit(False)).cast("long")
    tracks = ordered.select(F.inline(F.array(
        F.struct("song", "artist", F.lit(1).cast("long").alias("play"), F.lit(0).cast("long").alias("skip")),
        F.struct(F.col("prev_song").alias("song"), F.col("prev_artist").alias("artist"),
                 F.lit(0).cast("long").alias("play"), skipped.alias("skip")))))
    return tracks.where(F.col("song").isNotNull()).groupBy("song", "artist").agg(
        F.sum("play").alias("plays"), F.sum("skip").alias("skips")) \
        .withColumn("skip_rate", F.col("skips") / F.col("plays"))


def track_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Thumbs and playlist additions, credited to the track that was playing."""
    kinds = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}
    events = _session_events(raw.activity_log(spark, root), ["NextSong", *kinds.values()]) \
        .withColumn("play", F.when(is_play(), F.struct("ts", "item", "page", "song", "artist")))
    playing = running_max(events, ["user_id", "session_id"], ["ts", "item", "page"], ms_bucket("ts"), "play", "playing")
    return playing.where(F.col("playing.song").isNotNull()) \
        .groupBy(F.col("playing.song").alias("song"), F.col("playing.artist").alias("artist")).agg(
            F.count_if(is_play()).alias("plays"),
            *[F.count_if(F.col("page") == page).alias(name) for name, page in kinds.items()])


def star_listening_cube(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners, songs and seconds by week, tier and gender, with all subtotals."""
    records, log = raw.song_records(spark, root), raw.activity_log(spark, root)
    fact = facts.matched_plays(facts.play_lines(log), facts.track_catalog(records))[0]
    detail = fact.select(F.trunc(F.to_date("start_time"), "week").alias("week_start"), "level", "user_id", "song_id") \
        .join(dims.users_latest(log).select("user_id", "gender"), "user_id", "left") \
        .join(dims.songs_first(records).select("song_id", exact_decimal("duration").alias("duration")), "song_id", "left")
    detail = materialize(detail, "cube-plays")
    by = ["week_start", "level", "gender"]
    flags = [(F.grouping(c) == 1).alias(f"all_{c.removesuffix('_start')}s") for c in by]
    # Sums, listeners and songs are combined on their own before the eight groupings expand them:
    # there are far fewer listeners and far fewer songs in a week than pairs of both.
    sums = detail.groupBy(*by).agg(F.count("*").alias("plays"), F.sum("duration").alias("seconds")) \
        .cube(*by).agg(*flags, F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    listeners = detail.select(*by, "user_id").distinct().cube(*by).agg(*flags, F.count_distinct("user_id").alias("listeners"))
    songs = detail.select(*by, "song_id").distinct().cube(*by).agg(*flags, F.count_distinct("song_id").alias("songs"))
    parts = sums.unionByName(listeners, allowMissingColumns=True).unionByName(songs, allowMissingColumns=True)
    return parts.groupBy(*by, "all_weeks", "all_levels", "all_genders").agg(
        *[F.max(c).alias(c) for c in ("plays", "listeners", "songs")], F.max("seconds").cast("decimal(28,5)").alias("seconds"))


def unmatched_track_repair(spark: SparkSession, root: str) -> DataFrame:
    """A catalog song for each unmatched track that differs only in case, outer blanks
    or by up to a second in length; the closest length wins, then the lowest song id."""
    def plain(name: str):
        return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))

    catalog = facts.track_catalog(raw.song_records(spark, root)).select(
        plain("title").alias("_title"), plain("artist_name").alias("_name"), "duration", "song_id", "artist_id")
    missed = unmatched_tracks(spark, root).drop("listeners") \
        .withColumns({"_title": plain("song"), "_name": plain("artist")})
    apart = F.abs(F.col("length") - F.col("duration"))
    close = F.when(apart <= 1, F.struct(apart.cast("decimal(18,5)").alias("length_difference"), "song_id", "artist_id"))
    return missed.join(catalog, ["_title", "_name"], "left").groupBy("song", "artist", "length", "plays") \
        .agg(F.min(close).alias("best")) \
        .select("song", "artist", "length", "plays", "best.song_id", "best.artist_id", "best.length_difference")


def user_dimension_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily snapshots of all listeners seen so far, each with their last play's profile.

    The history has a folder per day, and a day that is loaded again replaces only its
    own.  The newest snapshot also replaces the current users table.
    """
    folder = folder or new_output_dir(spark, "user-snapshots")
    rows = lines(raw.activity_log(spark, root), ["page", "ts", "userId", "level", "firstName", "lastName", "gender",
                                                 "arrived_at"],
                 is_play() & F.col("ts").isNotNull() & F.col("level").isNotNull()).where(uid().isNotNull())
    profile = F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
    daily = materialize(rows.groupBy(uid().alias("user_id"), utc_day("ts").alias("day")).agg(
        F.max_by(profile, F.struct("ts", "arrived_at", *LINEAGE)).alias("profile")), "daily-profiles")
    days = [r.day for r in daily.select("day").distinct().orderBy("day").collect()]  # one value per day of the log
    until = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    valid = F.filter(F.array(*map(F.lit, days)).cast("array<date>"),
                     lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    history = daily.withColumn("until", until).select(F.explode(valid).alias("snapshot_date"), "user_id", "profile.*")
    sinks.spread_for_write(history, ["snapshot_date"]).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(f"{folder}/history")
    stored = spark.read.schema("user_id int, first_name string, last_name string, gender string, level string, "
                               "snapshot_date date").parquet(f"{folder}/history")
    if days:
        sinks.write_parquet(stored.where(F.col("snapshot_date") == F.lit(days[-1])).drop("snapshot_date"),
                            f"{folder}/users")
    return stored.select("snapshot_date", "user_id", "first_name", "last_name", "gender", "level")


def cancelled_listener_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The activity log without the personal data of listeners who cancelled.

    The log is written anew and only handed on once no erased id is left in it.
    """
    log = raw.activity_log(spark, root)
    gone = materialize(log.where(F.col("page") == "Cancellation Confirmation").select(uid().alias("_gone"))
                       .where(F.col("_gone").isNotNull()).distinct(), "erased-listeners")
    marked = raw.distinct_lines(log).join(gone, uid() == F.col("_gone"), "left")
    erased = F.col("_gone").isNotNull()
    kept = {c: F.when(~erased, F.col(c)) for c in ("firstName", "lastName", "gender", "location", "registration")}
    clean = materialize(marked.withColumns({"userId": F.when(erased, "").otherwise(F.col("userId")), **kept})
                        .select(*LINEAGE, "arrived_at", *raw.LOG_FIELDS), "erased-log")
    if not clean.join(gone, uid() == F.col("_gone"), "left_semi").isEmpty():
        raise RuntimeError("the new log still holds ids of erased listeners")
    return clean
