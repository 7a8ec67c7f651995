"""The song catalog over time: dated versions of every song, and recordings released more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import sinks
from encore.functions import exact_decimal
from encore.jobs.publishing import is_published, publish, published_parts, published_table
from encore.operators.graph import connected_components
from encore.operators.merge import last_per_key
from encore.operators.sequence import with_previous
from encore.session import materialize, new_output_dir
from encore.sources import raw
from encore.sources.raw import LINEAGE, distinct_lines

CATALOG_VERSION_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (src_file, src_line) song_id, arrived_at, src_file, src_line, title, artist_id, year,
    CAST(duration AS DECIMAL(18,5)) AS duration
  FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL
), l AS (
  SELECT *, {'t': title, 'a': artist_id, 'y': year, 'd': duration} AS entry FROM r
  QUALIFY row_number() OVER (PARTITION BY song_id, arrived_at ORDER BY src_file DESC, src_line DESC) = 1
), v AS (
  SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY arrived_at) = 1
    OR entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY song_id ORDER BY arrived_at)
)
SELECT song_id, title, artist_id, year, duration, arrived_at AS valid_from,
  lead(arrived_at) OVER (PARTITION BY song_id ORDER BY arrived_at) AS valid_to
FROM v
"""

RECORDING_GROUPS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT DISTINCT song_id, lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title,
    lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')) AS artist, CAST(duration AS DECIMAL(18,5)) AS duration
  FROM song_records WHERE song_id IS NOT NULL
), e AS (SELECT DISTINCT a.song_id AS a, b.song_id AS b FROM k a JOIN k b USING (title, artist, duration)),
r(node, label) AS (
  SELECT song_id, song_id FROM k
  UNION
  SELECT e.b, r.label FROM r JOIN e ON r.node = e.a
), c AS (SELECT node, min(label) AS recording FROM r GROUP BY node)
SELECT node AS song_id, recording AS recording_id, count(*) OVER (PARTITION BY recording) AS song_ids FROM c
"""

ENTRY = ["title", "artist_id", "year", "duration"]
_SONGS = ("song_id string, title string, artist_id string, year int, duration decimal(18,5), valid_from timestamp, "
          "seen_until timestamp")


def current_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The newest entry of every song, since when it holds, and its last arrival."""
    if not is_published(spark, folder, "songs"):
        return spark.createDataFrame([], _SONGS)
    return published_table(spark, folder, "songs")


def load_catalog_versions(spark: SparkSession, folder: str, records: DataFrame) -> None:
    """Append the versions that song records begin, and replace the current songs.

    Of a song's records that arrived together the last counts.  Those that arrived no later
    than what was loaded before are passed over, so a repeated load changes nothing.  New
    versions and songs are published together.
    """
    songs = current_songs(spark, folder)
    rows = last_per_key(distinct_lines(records.select(*LINEAGE, "song_id", "arrived_at", "title", "artist_id", "year",
                                                      exact_decimal("duration").alias("duration"))
                                       .where("song_id is not null and artist_id is not null and duration is not null")),
                        ["song_id", "arrived_at"], F.struct(*LINEAGE))
    new = rows.join(songs.select("song_id", "seen_until"), "song_id", "left") \
        .where("seen_until is null or arrived_at > seen_until") \
        .select("song_id", F.struct(*ENTRY).alias("entry"), "arrived_at", F.lit(None).cast("timestamp").alias("valid_from"))
    known = songs.select("song_id", F.struct(*ENTRY).alias("entry"), F.col("seen_until").alias("arrived_at"), "valid_from")
    ordered = with_previous(known.unionByName(new), ["song_id"], ["arrived_at"], F.to_date("arrived_at"), ["entry"])
    begins = F.col("valid_from").isNull() & ~F.col("entry").eqNullSafe(F.col("prev_entry"))
    ordered = materialize(ordered.select("song_id", "entry", "arrived_at", "valid_from", begins.alias("begins")),
                          "catalog-entries")
    if ordered.where("valid_from is null").isEmpty():
        return
    run = new_output_dir(spark, "catalog")
    versions = ordered.where("begins").select("song_id", "entry.*", F.col("arrived_at").alias("valid_from"))
    newest = ordered.groupBy("song_id").agg(
        F.max_by("entry", "arrived_at").alias("entry"),
        F.max(F.when(F.col("begins"), F.col("arrived_at")).otherwise(F.col("valid_from"))).alias("valid_from"),
        F.max("arrived_at").alias("seen_until")).select("song_id", "entry.*", "valid_from", "seen_until")
    publish(spark, folder, {"songs": sinks.write_parquet(newest, f"{run}/songs"),
                            "song_versions": sinks.write_parquet(versions, f"{run}/versions")})


def song_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every song with the time from and to which it held; the newest has no end."""
    versions = published_parts(spark, folder, "song_versions")
    if versions is None:
        versions = spark.createDataFrame([], _SONGS).drop("seen_until")
    back = versions.withColumn("back", -F.unix_micros("valid_from"))
    return with_previous(back, ["song_id"], ["back"], -F.unix_date(F.to_date("valid_from")), ["valid_from"], "next_") \
        .select("song_id", *ENTRY, "valid_from", F.col("next_valid_from").alias("valid_to"))


def catalog_version_history(spark: SparkSession, root: str, loads: int = 4) -> DataFrame:
    """Load the song records in order of arrival, in ``loads`` equal spans of time, and return all versions."""
    records, folder = raw.song_records(spark, root), new_output_dir(spark, "catalog-versions")
    first, last = records.agg(F.min(F.unix_micros("arrived_at")), F.max(F.unix_micros("arrived_at"))).first()
    if first is not None:
        span = (last - first) // loads + 1
        for start in range(first, last + 1, span):
            load_catalog_versions(spark, folder, records.where(
                F.unix_micros("arrived_at").between(start, start + span - 1)))
    return song_versions(spark, folder)


def recording_groups(spark: SparkSession, root: str) -> DataFrame:
    """Song ids that stand for the same recording: equal title, artist and length, also by way of others.

    The ids of one recording are linked to the smallest of them only, so a track released
    a thousand times has a thousand links and not a million.
    """
    def plain(name: str):
        return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))

    songs = raw.song_records(spark, root).where("song_id is not null").select(
        "song_id", plain("title").alias("title"), plain("artist_name").alias("artist"),
        exact_decimal("duration").alias("duration")).distinct()
    same = songs.where("title is not null and artist is not null and duration is not null")
    links = same.join(same.groupBy("title", "artist", "duration").agg(F.min("song_id").alias("first")),
                      ["title", "artist", "duration"]).select("song_id", "first")
    found = connected_components(links, "song_id", "first").select(F.col("node").alias("song_id"), "component")
    named = songs.select("song_id").distinct().join(found, "song_id", "left") \
        .select("song_id", F.coalesce("component", "song_id").alias("recording_id"))
    return named.join(named.groupBy("recording_id").agg(F.count("*").alias("song_ids")), "recording_id") \
        .select("song_id", "recording_id", "song_ids")
