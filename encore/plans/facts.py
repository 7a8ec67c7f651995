"""Fact tables: one row per play (or per play and matching song).

The four loaders differ in how a play finds its song:

* by title alone against distinct song rows (lake);
* by title, artist name and exact length against a keyed catalog, with at
  most one match and unmatched plays rejected (relational);
* by artist name alone against staged song records (warehouse);
* by title, artist name and rounded length, keeping unmatched plays (hourly).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import (
    calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp, exact_decimal, hash_key, round_to_scale,
    whole_number,
)
from encore.operators.keys import minute_bucket, surrogate_key
from encore.operators.matching import join_all_pairs, join_on, lookup_one, store_joined
from encore.operators.quality import reject_nulls
from encore.plans.dimensions import artists_first, songs_distinct, songs_first
from encore.session import materialize
from encore.sources.raw import LINEAGE, distinct_lines, plays

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]
LAKE_FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
                     "user_agent", "year", "month"]
HOURLY_FACT_COLUMNS = ["playid", "start_time", "userid", "level", "songid", "artistid", "sessionid",
                       "location", "user_agent"]
PLAY_FIELDS = ["page", "song", "artist", "length", "ts", "userId", "level", "sessionId", "location",
               "userAgent", "firstName", "lastName", "gender", "arrived_at", *LINEAGE]


def play_lines(log: DataFrame, fields: list[str] | None = None, list_files: bool = False) -> DataFrame:
    """Distinct play lines with only the needed fields (pruned before the shuffle).
    Set ``list_files`` when they are read several times, as for :func:`distinct_lines`."""
    return distinct_lines(plays(log.select(*(fields or PLAY_FIELDS))), list_files)


# --- lake: match on title -------------------------------------------------

def songplays_by_title(play_rows: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays joined to distinct song rows on title; unmatched plays are dropped
    and a title shared by several songs repeats the play."""
    start = F.col("start_time")
    rows = play_rows.withColumn("start_time", epoch_ms_to_timestamp("ts")).select(
        "start_time", whole_number("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), F.year(start).alias("year"), F.month(start).alias("month"), "song")
    matched = join_all_pairs(rows, songs.select("title", "song_id", "artist_id"), "song", "title")
    return matched.select(*LAKE_FACT_COLUMNS)


# --- relational: exact track match, rejects kept ---------------------------

def track_catalog(records: DataFrame) -> DataFrame:
    """Keyed catalog: first-wins songs joined to first-wins artists on artist_id."""
    songs = songs_first(records)
    artists = artists_first(records)
    return songs.join(artists.select("artist_id", "artist_name"), "artist_id").select(
        "title", "artist_name", "duration", "song_id", "artist_id")


def lookup_tracks(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach at most one catalog song to each play: equal title, artist name and
    exact length (five decimals); the lowest song_id among several; NULL ids
    without a match.  The number of rows equals the number of plays."""
    keyed = play_rows.withColumn("_length", exact_decimal("length"))
    found = lookup_one(keyed, catalog, [("song", "title"), ("artist", "artist_name"),
                                        ("_length", "duration")], ["song_id", "artist_id"])
    return found.drop("_length")


def relational_rules() -> list:
    """NOT NULL rules of the keyed fact, in the order they are checked."""
    return [
        (F.col("ts").isNotNull(), "missing_start_time"),
        (whole_number("userId").isNotNull(), "missing_user_id"),
        (F.col("level").isNotNull(), "missing_level"),
        (F.col("sessionId").isNotNull(), "missing_session_id"),
        (F.col("song_id").isNotNull(), "no_track_match"),
    ]


def matched_plays(play_rows: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the relational fact, not numbered yet, and its rejects.

    Each play gets at most one song; a play that breaks a NOT NULL rule is
    rejected with the first rule it fails.
    """
    return _split_plays(lookup_tracks(play_rows, catalog))


def _split_plays(looked: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept, rejected = reject_nulls(looked, relational_rules())
    rows = kept.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        whole_number("userId").cast("string").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").cast("string").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), *LINEAGE)
    return rows, rejected.select(*LINEAGE, "reason")


def stored_matches(play_rows: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`matched_plays`, but plays are stored with their songs, so that both come from one lookup."""
    looked = lookup_tracks(play_rows, catalog).select(
        "ts", "userId", "level", "sessionId", "song_id", "artist_id", "location", "userAgent", *LINEAGE)
    return _split_plays(store_joined(looked, "looked-up-plays"))


def songplays_strict(play_rows: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Relational fact with ids 1..N, and its rejects."""
    rows, rejected = stored_matches(play_rows, catalog)
    fact = surrogate_key(rows, "songplay_id", ["start_time", *LINEAGE], start=1,
                         bucket=minute_bucket("start_time"), stored=True).select(*FACT_COLUMNS, *LINEAGE)
    return fact, rejected


# --- warehouse: match on artist name ----------------------------------------

def songplays_by_artist(staged_events: DataFrame, staged_songs: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Staged plays joined to staged song records on artist name.

    A play repeats for every staged song of that artist.  Pairs missing a
    required column are left out; ids run 0..N-1 by time, play and song.
    Plays are numbered before they are paired, each with room for its songs.
    ``more`` columns of the fact are worked out once per play from its other columns.
    """
    play_rows = staged_events.where(F.col("page") == "NextSong").select(
        F.col("ts").alias("start_time"), F.col("user_id").cast("string").alias("user_id"), "level",
        F.col("session_id").cast("string").alias("session_id"), "location", "user_agent", "artist_name", *LINEAGE) \
        .dropna(subset=["start_time", "user_id", "level", "session_id", "artist_name"])
    names = play_rows.select(*more).columns
    play_rows = play_rows.select("*", *more)
    songs = staged_songs.dropna(subset=["song_id", "artist_id", "artist_name"])
    by_line = Window.partitionBy("artist_name").orderBy(*LINEAGE)
    songs = songs.select(F.col("artist_name").alias("_song_artist"), "song_id", "artist_id",
                         (F.row_number().over(by_line) - 1).alias("_nth"))
    widths = songs.groupBy("_song_artist").agg(F.count(F.lit(1)).alias("_songs"))
    numbered = surrogate_key(join_on(play_rows, widths, [("artist_name", "_song_artist")]), "_first_id",
                             ["start_time", *LINEAGE], start=0, bucket=minute_bucket("start_time"), width="_songs")
    pairs = join_all_pairs(numbered.drop("_songs", *LINEAGE), songs, "artist_name", "_song_artist")
    return pairs.withColumn("songplay_id", F.col("_first_id") + F.col("_nth")).select(*FACT_COLUMNS, *names)


# --- hourly: left match on rounded length, hashed ids -----------------------

def stage_song_keys(records: DataFrame) -> DataFrame:
    """Song match keys for the hourly load: title, artist name, rounded duration."""
    lines = distinct_lines(records.select(*LINEAGE, "title", "artist_name", "duration", "song_id", "artist_id"))
    return lines.select("title", "artist_name", round_to_scale("duration").alias("duration"),
                        "song_id", "artist_id")


def songplays_left(play_rows: DataFrame, song_keys: DataFrame) -> DataFrame:
    """Every play left-joined to staged songs on title, artist name and rounded
    length; no match leaves NULL ids and several matches give several rows.
    Plays without a session have no id, and those of no listener no user; both stay.
    ``playid`` hashes the session and the second-precision start time."""
    keyed = play_rows.withColumn("_length", round_to_scale("length"))
    joined = join_on(keyed, song_keys, [("song", "title"), ("artist", "artist_name"), ("_length", "duration")],
                     "left")
    start = epoch_ms_to_second("ts")
    return joined.select(
        hash_key("sessionId", start).alias("playid"), start.alias("start_time"),
        whole_number("userId").alias("userid"), "level", F.col("song_id").alias("songid"),
        F.col("artist_id").alias("artistid"), F.col("sessionId").alias("sessionid"), "location",
        F.col("userAgent").alias("user_agent"), *[c for c in joined.columns if c.startswith("_keep_")])


def lake_fact(log: DataFrame, records: DataFrame) -> DataFrame:
    """Lake fact straight from the raw inputs."""
    play_rows = play_lines(log, ["page", "song", "ts", "userId", "level", "sessionId", "location",
                                 "userAgent", *LINEAGE])
    return songplays_by_title(materialize(play_rows, "lake-plays"), materialize(songs_distinct(records), "lake-songs"))


def calendar_columns(start: str = "start_time") -> list:
    return [v.alias(k) for k, v in calendar_parts(start).items()]
