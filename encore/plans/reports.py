"""Data-quality reports on the raw inputs and the built dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import timestamp_text, whole_number
from encore.operators.quality import duplicate_keys, split_repeated
from encore.sources.raw import LINEAGE, LOG_FIELDS, distinct_lines


def artist_name_variants(records: DataFrame) -> DataFrame:
    """Artist ids found under two or more name spellings, with records per spelling."""
    rows = distinct_lines(records.select(*LINEAGE, "artist_id", "artist_name")
                          .where(F.col("artist_id").isNotNull()))
    per_name = rows.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("records"))
    names = F.count(F.lit(1)).over(Window.partitionBy("artist_id"))
    return per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def song_version_conflicts(records: DataFrame) -> DataFrame:
    """Song ids whose records disagree on title, artist, year or duration."""
    rows = distinct_lines(records.select(*LINEAGE, "song_id", "title", "artist_id", "year", "duration",
                                         "arrived_at").where(F.col("song_id").isNotNull()))
    per_version = rows.groupBy("song_id", "title", "artist_id", "year", "duration").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    per_song = per_version.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("records"),
        F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
    return per_song.where(F.col("versions") >= 2)


def redelivered_event_report(log: DataFrame) -> DataFrame:
    """Events whose eighteen logged fields recur at two or more distinct lines.

    Only log lines whose fields occur again are shuffled whole."""
    rows = split_repeated(log.select(*LINEAGE, *LOG_FIELDS), LOG_FIELDS)[1].distinct()
    per_content = rows.groupBy(*LOG_FIELDS).agg(F.count(F.lit(1)).alias("copies"),
                                                F.count_distinct("src_file").alias("files"))
    return per_content.where(F.col("copies") >= 2).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "page", "copies", "files")


def session_owner_conflicts(log: DataFrame) -> DataFrame:
    """Session numbers used by two or more listeners, one row per (session, listener)."""
    uid = whole_number("userId")
    rows = distinct_lines(log.select(*LINEAGE, "sessionId", "userId", "ts")
                          .where(F.col("sessionId").isNotNull())).where(uid.isNotNull())
    per_owner = rows.groupBy(F.col("sessionId").alias("session_id"), uid.alias("user_id")).agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    owners = F.count(F.lit(1)).over(Window.partitionBy("session_id"))
    return per_owner.withColumn("_owners", owners).where(F.col("_owners") >= 2).drop("_owners")


def duplicate_key_report(users: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame) -> DataFrame:
    """Declared primary-key values that occur on more than one row."""
    checks = [
        ("users", users, F.col("user_id").cast("string")),
        ("songs", songs, F.col("song_id")),
        ("artists", artists, F.col("artist_id")),
        ("time", time, timestamp_text("start_time", millis=True)),
    ]
    parts = [duplicate_keys(df.select(key.alias("key_value")), ["key_value"])
             .select(F.lit(name).alias("table_name"), "key_value", "rows") for name, df, key in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_preview(table: DataFrame, order: str = "user_id", n: int = 5) -> DataFrame:
    """The first and the last ``n`` rows of a table under a numeric order.

    Both ends are top-k selections, so no full sort of the table is needed.
    """
    value = F.col(order).cast("decimal(38,0)")
    head = table.orderBy(value.asc()).limit(n)
    tail = table.orderBy(value.desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(value.asc())).cast("int")
    return (head.select(F.lit("head").alias("position"), rank.alias("rank"), *table.columns)
            .unionByName(tail.select(F.lit("tail").alias("position"), rank.alias("rank"), *table.columns)))


def first_record_per_file(records: DataFrame) -> DataFrame:
    """The record with the smallest line number of every song file."""
    cols = ["song_id", "title", "artist_id", "artist_name", "year", "duration"]
    first = records.groupBy("src_file").agg(F.min_by(F.struct(*cols), F.col("src_line")).alias("_r"))
    return first.select("src_file", *[F.col(f"_r.{c}").alias(c) for c in cols])


def ingest_counts(name: str, df: DataFrame) -> DataFrame:
    """Files, distinct lines and physical rows of one raw input."""
    per_line = df.groupBy(*LINEAGE).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"),
                                                F.sum("n").alias("rows"))
    return per_file.agg(F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"),
                        F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit(name).alias("table_name"), "files",
        F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("rows", F.lit(0)).alias("rows"))
