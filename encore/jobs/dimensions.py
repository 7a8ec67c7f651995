"""Dimension jobs over the landed tables.

The SQL constants state the same results in plain SQL over the landed tables
(each registered as a view under its own name); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans import dimensions as dims
from encore.sources import raw

SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration
FROM song_records
"""

SONGS_FIRST_SQL = """
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration
FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY arrived_at, src_file, src_line) AS rn
  FROM song_records
  WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL
) WHERE rn = 1
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location,
  CAST(artist_latitude AS DECIMAL(18,5)) AS artist_latitude,
  CAST(artist_longitude AS DECIMAL(18,5)) AS artist_longitude
FROM song_records
"""

ARTISTS_FIRST_SQL = """
SELECT artist_id, artist_name, artist_location,
  CAST(artist_latitude AS DECIMAL(18,5)) AS artist_latitude,
  CAST(artist_longitude AS DECIMAL(18,5)) AS artist_longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY arrived_at, src_file, src_line) AS rn
  FROM song_records WHERE artist_id IS NOT NULL
) WHERE rn = 1
"""

USERS_ALL_EVENTS_SQL = """
SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
  gender, level
FROM activity_log
WHERE regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
"""

USERS_FROM_PLAYS_SQL = """
SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
  gender, level
FROM activity_log
WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
"""

USERS_LATEST_SQL = """
SELECT CAST(CAST(userId AS INTEGER) AS VARCHAR) AS user_id, firstName AS first_name,
  lastName AS last_name, gender, level
FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(userId AS INTEGER)
                               ORDER BY arrived_at DESC, src_file DESC, src_line DESC) AS rn
  FROM activity_log
  WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
    AND level IS NOT NULL
) WHERE rn = 1
"""

TIME_FROM_PLAYS_SQL = """
WITH p AS (
  SELECT DISTINCT src_file, src_line, epoch_ms(ts) AS start_time
  FROM activity_log WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY start_time, src_file, src_line) AS BIGINT) AS time_id,
  start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM p
"""


def songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension as distinct rows; conflicting versions of an id all survive."""
    return dims.songs_distinct(raw.song_records(spark, root))


def songs_first(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension, one row per song id from its first valid record."""
    return dims.songs_first(raw.song_records(spark, root))


def artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension as distinct rows of the artist fields."""
    return dims.artists_distinct(raw.song_records(spark, root))


def artists_first(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension, one row per artist id from its first record."""
    return dims.artists_first(raw.song_records(spark, root))


def users_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension as distinct profiles over every page of the log."""
    return dims.users_all_events(raw.activity_log(spark, root))


def users_from_plays(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension as distinct profiles over plays only."""
    return dims.users_from_plays(raw.activity_log(spark, root))


def users_latest(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension where the last valid play of each listener wins."""
    return dims.users_latest(raw.activity_log(spark, root))


def time_from_plays(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension with one row per play, Monday = 0."""
    return dims.time_from_plays(raw.activity_log(spark, root))
