"""What listeners' plays mean to artists and to themselves: royalty shares and yearly reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import exact_decimal, nan_to_null, utc_day
from encore.plans.analytics import is_play, uid
from encore.session import materialize
from encore.sources import raw
from encore.sources.raw import LINEAGE

_ONCE_SQL = """
once AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS uid, CAST(epoch_ms(ts) AS DATE) AS day FROM activity_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND regexp_full_match(userId, '[0-9]+')
    AND TRY_CAST(userId AS INTEGER) IS NOT NULL AND {where}
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER), sessionId, itemInSession, ts
                             ORDER BY src_file, src_line) = 1)"""

ARTIST_ROYALTY_SHARES_SQL = "WITH" + _ONCE_SQL.format(where=r"level = 'paid' AND regexp_matches(artist, '\S')") + r""",
a AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, lower(regexp_replace(artist, '^\s+|\s+$', '', 'g')) AS artist,
        uid, count(*) AS n FROM once GROUP BY ALL),
u AS (SELECT *, sum(n) OVER (PARTITION BY month, uid) AS user_plays, sum(n) OVER (PARTITION BY month) AS all_plays FROM a),
m AS (SELECT month, count(DISTINCT uid) AS users FROM a GROUP BY month)
SELECT month, artist, sum(n) AS plays, count(*) AS listeners, sum(n) / any_value(all_plays) AS pooled_share,
  sum(n / user_plays) / any_value(users) AS listener_share
FROM u JOIN m USING (month) GROUP BY month, artist
"""

LISTENER_YEAR_REVIEW_SQL = "WITH" + _ONCE_SQL.format(where="true") + """,
y AS (SELECT *, year(day) AS year, hour(epoch_ms(ts)) AS hour FROM once),
t AS (SELECT uid, year, count(*) AS plays, count(DISTINCT artist) AS artists,
        sum(CASE WHEN length IS NULL OR isnan(length) THEN 0 ELSE CAST(length AS DECIMAL(18,5)) END) AS seconds
      FROM y GROUP BY ALL),
a AS (SELECT uid, year, artist FROM y WHERE artist IS NOT NULL GROUP BY uid, year, artist
      QUALIFY row_number() OVER (PARTITION BY uid, year ORDER BY count(*) DESC, artist) = 1),
s AS (SELECT uid, year, song, artist FROM y WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY uid, year, song, artist
      QUALIFY row_number() OVER (PARTITION BY uid, year ORDER BY count(*) DESC, song, artist) = 1),
h AS (SELECT uid, year, hour FROM y GROUP BY uid, year, hour
      QUALIFY row_number() OVER (PARTITION BY uid, year ORDER BY count(*) DESC, hour) = 1),
d AS (SELECT uid, year, day - CAST(row_number() OVER (PARTITION BY uid, year ORDER BY day) AS INTEGER) AS run
      FROM (SELECT DISTINCT uid, year, day FROM y)),
k AS (SELECT uid, year, max(n) AS streak FROM (SELECT uid, year, run, count(*) AS n FROM d GROUP BY ALL) GROUP BY ALL)
SELECT uid, year, plays, seconds, artists, a.artist, s.song, s.artist, hour, streak
FROM t LEFT JOIN a USING (uid, year) LEFT JOIN s USING (uid, year) JOIN h USING (uid, year) JOIN k USING (uid, year)
"""


def plays_once(log: DataFrame, columns: list[str], where: Column | None = None) -> DataFrame:
    """Plays by known listeners with ``columns``; a play that was delivered again counts once.

    Lines agreeing in listener, session, place in the session and time are one play, taken
    from the first of them by file and line."""
    rows = log.where(is_play() & F.col("ts").isNotNull() & uid().isNotNull())
    rows = rows if where is None else rows.where(where)
    picked = rows.groupBy(uid().alias("user_id"), "sessionId", "itemInSession", "ts").agg(
        F.min_by(F.struct(*columns), F.struct(*LINEAGE)).alias("play"))
    return picked.select("user_id", "ts", "play.*")


def artist_royalty_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's monthly share of paid listening, over all plays and listener by listener.

    Plays are first counted per listener and artist, so popular artists and busy listeners
    are combined before any shuffle."""
    paid = plays_once(raw.activity_log(spark, root), ["artist"], (F.col("level") == "paid") & F.col("artist").rlike(r"\S"))
    heard = materialize(paid.groupBy(
        F.trunc(utc_day("ts"), "month").alias("month"), "user_id",
        F.lower(F.regexp_replace("artist", r"(?U)^\s+|\s+$", "")).alias("artist")).agg(F.count("*").alias("n")), "artist-plays")
    users = heard.groupBy("month", "user_id").agg(F.sum("n").alias("user_plays"))
    months = users.groupBy("month").agg(F.sum("user_plays").alias("all_plays"), F.count("*").alias("users"))
    artists = heard.join(users, ["month", "user_id"]).groupBy("month", "artist").agg(
        F.sum("n").cast("bigint").alias("plays"), F.count("*").alias("listeners"),
        F.sum(F.col("n") / F.col("user_plays")).alias("weight"))
    return artists.join(months, "month").select(
        "month", "artist", "plays", "listeners", (F.col("plays") / F.col("all_plays")).alias("pooled_share"),
        (F.col("weight") / F.col("users")).alias("listener_share"))


def listener_year_review(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's year: plays, seconds, favourites, busiest hour and longest run of days with a play."""
    plays = plays_once(raw.activity_log(spark, root), ["artist", "song", "length"])
    day = utc_day("ts")
    plays = materialize(plays.select(
        "user_id", F.year(day).alias("year"), day.alias("day"), F.floor(F.col("ts") / 3_600_000).alias("hour"), "artist", "song",
        F.coalesce(exact_decimal(nan_to_null("length")), F.lit(0).cast("decimal(18,5)")).alias("seconds")), "year-plays")
    key = ["user_id", "year"]

    def favourite(rows: DataFrame, *columns: str) -> DataFrame:
        counts = rows.groupBy(*key, *columns).agg((-F.count("*")).alias("rank"))
        return counts.groupBy(*key).agg(F.min(F.struct("rank", *columns)).alias("best"), F.count("*").alias("different"))

    totals = plays.groupBy(*key).agg(F.count("*").alias("plays"), F.sum("seconds").cast("decimal(28,5)").alias("track_seconds"))
    artists = favourite(plays.where("artist is not null"), "artist").select(
        *key, F.col("different").alias("artists"), F.col("best.artist").alias("top_artist"))
    songs = favourite(plays.where("song is not null and artist is not null"), "song", "artist").select(
        *key, F.col("best.song").alias("top_song"), F.col("best.artist").alias("top_song_artist"))
    hours = favourite(plays.withColumn("hour", F.pmod("hour", F.lit(24)).cast("int")), "hour").select(
        *key, F.col("best.hour").alias("busiest_hour"))
    # At most 366 days each: consecutive days keep their distance from their number.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*key).orderBy("day")))
    streaks = plays.select(*key, "day").distinct().select(*key, run.alias("run")).groupBy(*key, "run").agg(
        F.count("*").cast("int").alias("days")).groupBy(*key).agg(F.max("days").alias("longest_streak"))
    return totals.join(artists, key, "left").join(songs, key, "left").join(hours, key).join(streaks, key).select(
        *key, "plays", "track_seconds", F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"), "top_artist",
        "top_song", "top_song_artist", "busiest_hour", "longest_streak")
