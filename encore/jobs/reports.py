"""Data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import sinks
from encore.plans import dimensions as dims
from encore.plans import reports
from encore.plans.staging import quarantine_log, quarantine_songs
from encore.session import new_output_dir
from encore.sources import raw
from encore.sources.raw import LINEAGE

_LOG = "(SELECT DISTINCT ON (src_file, src_line) * FROM activity_log)"
_SONGS = "(SELECT DISTINCT ON (src_file, src_line) * FROM song_records)"
_UID = "(CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END)"

ARTIST_NAME_VARIANTS_SQL = f"""
SELECT artist_id, artist_name, records FROM (
  SELECT artist_id, artist_name, count(*) AS records, count(*) OVER (PARTITION BY artist_id) AS names
  FROM {_SONGS} WHERE artist_id IS NOT NULL GROUP BY 1, 2) WHERE names >= 2
"""

SONG_VERSION_CONFLICTS_SQL = f"""
SELECT song_id, count(DISTINCT row(title, artist_id, year, duration)) AS versions, count(*) AS records,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM {_SONGS} WHERE song_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT row(title, artist_id, year, duration)) >= 2
"""

REDELIVERED_EVENT_REPORT_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
  count(*) AS copies, count(DISTINCT src_file) AS files
FROM {_LOG}
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
  registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) >= 2
"""

SESSION_OWNER_CONFLICTS_SQL = f"""
SELECT session_id, user_id, events, first_ts, last_ts FROM (
  SELECT sessionId AS session_id, {_UID} AS user_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) OVER (PARTITION BY sessionId) AS owners
  FROM {_LOG} WHERE sessionId IS NOT NULL AND {_UID} IS NOT NULL GROUP BY 1, 2) WHERE owners >= 2
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS rows FROM (
  SELECT DISTINCT {_UID} AS user_id, firstName, lastName, gender, level FROM activity_log
  WHERE {_UID} IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM (
  SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) FROM song_records)
  WHERE song_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM (
  SELECT DISTINCT artist_id, artist_name, artist_location, CAST(artist_latitude AS DECIMAL(18,5)),
    CAST(artist_longitude AS DECIMAL(18,5)) FROM song_records)
  WHERE artist_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'time', strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM {_LOG}
  WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

TABLE_PREVIEW_SQL = """
WITH u AS (
  SELECT CAST(CAST(userId AS INTEGER) AS VARCHAR) AS user_id, firstName AS first_name, lastName AS last_name,
    gender, level, CAST(userId AS INTEGER) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY CAST(userId AS INTEGER)
                                 ORDER BY arrived_at DESC, src_file DESC, src_line DESC) AS rn
    FROM activity_log WHERE page = 'NextSong' AND regexp_full_match(userId, '[0-9]+')
      AND TRY_CAST(userId AS INTEGER) IS NOT NULL AND level IS NOT NULL) WHERE rn = 1),
h AS (SELECT * FROM u ORDER BY n LIMIT 5), t AS (SELECT * FROM u ORDER BY n DESC LIMIT 5)
SELECT 'head' AS position, CAST(row_number() OVER (ORDER BY n) AS INTEGER) AS rank, user_id, first_name,
  last_name, gender, level FROM h
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY n) AS INTEGER), user_id, first_name, last_name, gender, level FROM t
"""

FIRST_RECORD_PER_FILE_SQL = """
SELECT src_file, song_id, title, artist_id, artist_name, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY src_line) AS rn FROM song_records) WHERE rn = 1
"""

INGEST_FILE_COUNTS_SQL = """
SELECT 'song_records' AS table_name, count(DISTINCT src_file) AS files,
  count(DISTINCT row(src_file, src_line)) AS lines, count(*) AS rows FROM song_records
UNION ALL
SELECT 'activity_log', count(DISTINCT src_file), count(DISTINCT row(src_file, src_line)), count(*) FROM activity_log
UNION ALL
SELECT 'activity_csv', count(DISTINCT src_file), count(DISTINCT row(src_file, src_line)), count(*) FROM activity_csv
"""

LOG_RECORD_QUARANTINE_SQL = f"""
SELECT src_file, src_line, CASE
  WHEN ts IS NULL THEN 'missing_ts'
  WHEN sessionId IS NULL THEN 'missing_session'
  WHEN userId IS NULL OR (userId <> '' AND NOT regexp_full_match(userId, '[0-9]+')) THEN 'bad_user_id'
  WHEN page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL) THEN 'play_without_track'
  WHEN level IS NULL AND auth = 'Logged In' THEN 'missing_level' END AS reason
FROM {_LOG}
WHERE ts IS NULL OR sessionId IS NULL OR userId IS NULL OR (userId <> '' AND NOT regexp_full_match(userId, '[0-9]+'))
  OR (page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL))
  OR (level IS NULL AND auth = 'Logged In')
"""

SONG_RECORD_QUARANTINE_SQL = f"""
SELECT src_file, src_line, song_id, CASE
  WHEN song_id IS NULL OR NOT regexp_matches(song_id, '\\S') THEN 'missing_song_id'
  WHEN artist_id IS NULL OR NOT regexp_matches(artist_id, '\\S') THEN 'missing_artist_id'
  ELSE 'missing_duration' END AS reason
FROM {_SONGS}
WHERE song_id IS NULL OR NOT regexp_matches(song_id, '\\S') OR artist_id IS NULL
  OR NOT regexp_matches(artist_id, '\\S') OR duration IS NULL
"""


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids that appear under several name spellings."""
    return reports.artist_name_variants(raw.song_records(spark, root))


def song_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song ids whose records disagree."""
    return reports.song_version_conflicts(raw.song_records(spark, root))


def redelivered_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Log events delivered at more than one line."""
    return reports.redelivered_event_report(raw.activity_log(spark, root))


def session_owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Session numbers shared by several listeners."""
    return reports.session_owner_conflicts(raw.activity_log(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values repeated in the set-wise dimensions."""
    records, log = raw.song_records(spark, root), raw.activity_log(spark, root)
    return reports.duplicate_key_report(dims.users_all_events(log), dims.songs_distinct(records),
                                        dims.artists_distinct(records), dims.time_from_plays(log))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """First and last five rows of the users dimension by numeric id."""
    return reports.table_preview(dims.users_latest(raw.activity_log(spark, root)))


def first_record_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The first record of every song file."""
    return reports.first_record_per_file(raw.song_records(spark, root))


def ingest_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files, distinct lines and rows ingested per raw input."""
    parts = [reports.ingest_counts(name, raw.read_table(spark, root, name, LINEAGE))
             for name in ["song_records", "activity_log", "activity_csv"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def log_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate log lines: write the kept lines and the quarantined ones with a
    reason as two tables; returns the quarantine as stored."""
    kept, rejected = quarantine_log(raw.activity_log(spark, root))
    folder = new_output_dir(spark, "log-quarantine")
    sinks.write_parquet(kept, f"{folder}/kept")
    sinks.write_parquet(rejected.select(*LINEAGE, "reason"), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def song_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set aside song records missing a required key; returns the quarantine."""
    kept, rejected = quarantine_songs(raw.song_records(spark, root))
    folder = new_output_dir(spark, "song-quarantine")
    sinks.write_parquet(kept, f"{folder}/kept")
    sinks.write_parquet(rejected.select(*LINEAGE, "song_id", "reason"), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")
