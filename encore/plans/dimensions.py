"""Dimension tables of the star schema: songs, artists, users and time.

Several variants exist because loaders differ: set-wise loads keep distinct
rows (conflicting versions survive), keyed loads keep the first or the last
row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import (
    arrival_order, calendar_parts, epoch_ms_to_timestamp, exact_decimal, weekday_number, whole_number,
)
from encore.operators.keys import minute_bucket, surrogate_key
from encore.operators.merge import first_per_key, last_per_key
from encore.sources.raw import distinct_lines, plays

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["time_id", "start_time", "hour", "day", "week", "month", "year", "weekday"]


def song_rows(records: DataFrame) -> DataFrame:
    """Song fields of raw records with the duration as an exact decimal."""
    return records.select("song_id", "title", "artist_id", "year",
                          exact_decimal("duration").alias("duration"))


def artist_rows(records: DataFrame) -> DataFrame:
    """Artist fields of raw records with coordinates as exact decimals."""
    return records.select("artist_id", "artist_name", "artist_location",
                          exact_decimal("artist_latitude").alias("artist_latitude"),
                          exact_decimal("artist_longitude").alias("artist_longitude"))


def songs_distinct(records: DataFrame) -> DataFrame:
    """Distinct song rows: a song id with conflicting versions keeps them all."""
    return song_rows(records).distinct()


def artists_distinct(records: DataFrame) -> DataFrame:
    """Distinct artist rows: several spellings of one artist id all survive."""
    return artist_rows(records).distinct()


def songs_first(records: DataFrame) -> DataFrame:
    """One row per song id from its first valid record in arrival order.

    A record is valid when song_id, artist_id and duration are present; an
    invalid record never claims a song id, even when it arrives first.
    """
    valid = records.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
                          & F.col("duration").isNotNull())
    rows = valid.select("song_id", "title", "artist_id", "year",
                        exact_decimal("duration").alias("duration"), arrival_order().alias("_order"))
    return first_per_key(rows, ["song_id"], F.col("_order")).drop("_order")


def artists_first(records: DataFrame) -> DataFrame:
    """One row per artist id from the first record carrying it, valid song or not."""
    rows = records.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "artist_name", "artist_location",
        exact_decimal("artist_latitude").alias("artist_latitude"),
        exact_decimal("artist_longitude").alias("artist_longitude"),
        arrival_order().alias("_order"))
    return first_per_key(rows, ["artist_id"], F.col("_order")).drop("_order")


def user_rows(log: DataFrame) -> DataFrame:
    """Listener profile columns of log lines whose userId is a whole number."""
    uid = whole_number("userId")
    return log.where(uid.isNotNull()).select(
        uid.alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")


def users_all_events(log: DataFrame) -> DataFrame:
    """Distinct profiles over every page: a level change yields two rows."""
    return user_rows(log.select("userId", "firstName", "lastName", "gender", "level")).distinct()


def users_from_plays(log: DataFrame) -> DataFrame:
    """Distinct profiles over plays only."""
    return user_rows(plays(log.select("page", "userId", "firstName", "lastName", "gender", "level"))
                     ).distinct()


def users_latest(log: DataFrame) -> DataFrame:
    """One row per listener from their last valid play in arrival order.

    Valid plays have a whole-number userId and a level.  Every attribute of
    the winning play is taken, NULLs included.  Repeated copies of a line are
    identical, so they cannot change the winner.
    """
    uid = whole_number("userId")
    valid = plays(log).where(uid.isNotNull() & F.col("level").isNotNull()).select(
        uid.alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", arrival_order().alias("_order"))
    latest = last_per_key(valid, ["user_id"], F.col("_order")).drop("_order")
    return latest.withColumn("user_id", F.col("user_id").cast("string"))


def calendar_row(start_time: str = "start_time", convention: str = "mon0") -> list:
    parts = calendar_parts(start_time)
    return [F.col(start_time).alias("start_time"), *[v.alias(k) for k, v in parts.items()],
            weekday_number(start_time, convention).alias("weekday")]


def time_from_plays(log: DataFrame, convention: str = "mon0", start: int = 1) -> DataFrame:
    """One calendar row per play with a time, matched or not, without deduplication.

    Two plays at the same instant give two rows; ids run ``start`` .. N.
    """
    lines = distinct_lines(plays(log.select("page", "ts", "src_file", "src_line"))
                           .where(F.col("ts").isNotNull()))
    timed = lines.select(epoch_ms_to_timestamp("ts").alias("start_time"), "src_file", "src_line")
    rows = timed.select(*calendar_row("start_time", convention), "src_file", "src_line")
    keyed = surrogate_key(rows, "time_id", ["start_time", "src_file", "src_line"], start=start,
                          bucket=minute_bucket("start_time"))
    return keyed.select(*TIME_COLUMNS)


def time_from_fact(fact: DataFrame, convention: str = "sun0", id_column: str = "songplay_id") -> DataFrame:
    """One calendar row per fact row, so it inherits the fact's repeats and losses.

    The fact's own dense ids already number its rows once each, so they serve
    as time ids and no second numbering pass is needed.  Calendar columns that the fact
    has already are taken as they are."""
    calendar = TIME_COLUMNS[1:] if set(TIME_COLUMNS[1:]) <= set(fact.columns) else calendar_row("start_time", convention)
    rows = fact.select(F.col(id_column).alias("time_id"), *calendar)
    return rows.select(*TIME_COLUMNS)
