"""One listening history from the raw files of both activity feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import sinks
from encore.functions import epoch_ms_to_timestamp, exact_decimal, whole_number
from encore.functions.columns import EXACT
from encore.operators.quality import split_repeated
from encore.operators.relational import project_positions
from encore.sources import files
from encore.sources.raw import CSV_FIELDS, LOG_FIELDS

# The logged fields by their place in a line, and all of them as text.
LOG_PATHS = [(f"$.{name}", name, "string") for name in LOG_FIELDS]
SONG_COLUMNS = [("song_id", "string"), ("song_title", "string"), ("artist_name", "string"), ("song_length", "double")]
SONG_KEYS = {"song_title": "title", "song_length": "duration"}
# Fields that tell nearly all plays apart.
PLAY_KEY = ["ts", "userId", "sessionId", "itemInSession"]


def _text(name: str) -> Column:
    """Text exactly as logged; '' says that there is none."""
    return F.nullif(F.col(name), F.lit(""))


def _plays(feed: str, lines: DataFrame) -> DataFrame:
    """The plays of a feed, typed.  Lines that agree in all logged fields are one play.

    Only lines that share their time, listener and place in the session are compared in full."""
    single, repeated = split_repeated(lines.where(F.col("page") == "NextSong"), PLAY_KEY)
    plays = single.unionByName(repeated.distinct())
    return plays.select(
        F.lit(feed).alias("feed"),
        epoch_ms_to_timestamp(whole_number("ts", allow_fraction_zero=True, type_name="bigint")).alias("start_time"),
        whole_number("userId", allow_fraction_zero=True).alias("user_id"),
        whole_number("sessionId", allow_fraction_zero=True).alias("session_id"),
        whole_number("itemInSession", allow_fraction_zero=True).alias("item_in_session"),
        *[_text(name).alias(name) for name in ("level", "artist", "song")], F.col("length").try_cast(EXACT).alias("length"))


def unified_history(spark: SparkSession, log_files: str, song_files: str, csv_files: str, folder: str) -> DataFrame:
    """Every play of the JSON log and of the CSV exports once, with its catalog song.

    The three kinds of files are staged as tables under ``folder`` first: log lines by the
    paths of their fields, song records by the names of theirs, exports by position.  A
    play's song is the lowest song id with its title, artist and length; a play that the
    catalog does not have keeps a NULL ``song_id``, and so do values that do not convert.
    """
    log = files.stage_json_by_paths(spark, log_files, LOG_PATHS, width=None)
    songs = files.stage_json_by_name(spark, song_files, SONG_COLUMNS, SONG_KEYS, width=None)
    exports = project_positions(files.scan_csv_files(spark, csv_files, len(CSV_FIELDS)), range(len(CSV_FIELDS)), CSV_FIELDS)
    log, songs, exports = (spark.read.parquet(sinks.write_parquet(df, f"{folder}/{name}")) for name, df in
                           (("staging_log", log), ("staging_songs", songs), ("staging_csv", exports)))
    tracks = songs.select(F.col("song_title").alias("song"), F.col("artist_name").alias("artist"),
                          exact_decimal("song_length").alias("length"), "song_id") \
        .groupBy("song", "artist", "length").agg(F.min("song_id").alias("song_id"))
    plays = _plays("log", log).unionByName(_plays("csv", exports))
    return plays.join(tracks, ["song", "artist", "length"], "left").select(
        "feed", "start_time", "user_id", "session_id", "item_in_session", "level", "artist", "song", "length", "song_id")
