"""Star-schema loads and the queries over their fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import sinks
from encore.functions import exact_decimal
from encore.operators.quality import enforce, quality_report, record_run
from encore.plans import dimensions as dims
from encore.plans import facts
from encore.plans import star as builds
from encore.plans.staging import stage_events, stage_songs
from encore.session import materialize, new_output_dir
from encore.sources import raw
from encore.sources.raw import LINEAGE

# Plain-SQL statement of the keyed catalog and the exact track match.
CATALOG_SQL = """
songs AS (
  SELECT song_id, title, artist_id, CAST(duration AS DECIMAL(18,5)) AS duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY arrived_at, src_file, src_line) AS rn
    FROM song_records
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL) WHERE rn = 1
), artists AS (
  SELECT artist_id, artist_name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY arrived_at, src_file, src_line) AS rn
    FROM song_records WHERE artist_id IS NOT NULL) WHERE rn = 1
), catalog AS (
  SELECT s.title, a.artist_name, s.duration, min(s.song_id) AS song_id,
         arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a USING (artist_id)
  GROUP BY s.title, a.artist_name, s.duration
), plays AS (
  SELECT DISTINCT ON (src_file, src_line) * FROM activity_log WHERE page = 'NextSong'
), looked AS (
  SELECT p.*, c.song_id, c.artist_id,
    CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS uid
  FROM plays p LEFT JOIN catalog c
    ON p.song = c.title AND p.artist = c.artist_name AND CAST(p.length AS DECIMAL(18,5)) = c.duration
), fact AS (
  SELECT CAST(row_number() OVER (ORDER BY ts, src_file, src_line) AS BIGINT) AS songplay_id,
    epoch_ms(ts) AS start_time, CAST(uid AS VARCHAR) AS user_id, level, song_id, artist_id,
    CAST(sessionId AS VARCHAR) AS session_id, location, userAgent AS user_agent
  FROM looked
  WHERE ts IS NOT NULL AND uid IS NOT NULL AND level IS NOT NULL AND sessionId IS NOT NULL
    AND song_id IS NOT NULL
)"""

RELATIONAL_STAR_LOAD_SQL = "WITH " + CATALOG_SQL.strip() + "\nSELECT * FROM fact"

PLAY_TRACK_LOOKUP_SQL = "WITH " + CATALOG_SQL.strip() + "\nSELECT src_file, src_line, song_id, artist_id FROM looked"

SONGPLAY_REJECTS_SQL = "WITH " + CATALOG_SQL.strip() + """
SELECT src_file, src_line, CASE
  WHEN ts IS NULL THEN 'missing_start_time'
  WHEN uid IS NULL THEN 'missing_user_id'
  WHEN level IS NULL THEN 'missing_level'
  WHEN sessionId IS NULL THEN 'missing_session_id'
  ELSE 'no_track_match' END AS reason
FROM looked
WHERE ts IS NULL OR uid IS NULL OR level IS NULL OR sessionId IS NULL OR song_id IS NULL
"""

UNMATCHED_TRACKS_SQL = "WITH " + CATALOG_SQL.strip() + """
SELECT song, artist, CAST(length AS DECIMAL(18,5)) AS length, count(*) AS plays,
  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM looked WHERE song_id IS NULL
GROUP BY song, artist, CAST(length AS DECIMAL(18,5))
"""

PLAYS_BY_USER_AGENT_SQL = "WITH " + CATALOG_SQL.strip() + """
SELECT user_agent, count(*) AS plays FROM fact GROUP BY user_agent ORDER BY user_agent NULLS LAST
"""

PLAYS_BY_SONG_SQL = "WITH " + CATALOG_SQL.strip() + """
SELECT song_id, count(*) AS plays FROM fact GROUP BY song_id ORDER BY song_id
"""

PLAYS_BY_ARTIST_SQL = "WITH " + CATALOG_SQL.strip() + """
SELECT artist_id, count(*) AS plays FROM fact GROUP BY artist_id ORDER BY artist_id
"""

FREE_PLAYS_PER_SESSION_SQL = "WITH " + CATALOG_SQL.strip() + """
SELECT session_id, count(*) AS plays FROM fact WHERE level = 'free' GROUP BY session_id
"""


def relational_star_build(spark: SparkSession, root: str) -> dict[str, str]:
    """Load the keyed star into a fresh folder (the tables are recreated on
    every run) and return the path of each table, rejects included."""
    records, play_rows = builds.relational_inputs(raw.song_records(spark, root), raw.activity_log(spark, root))
    star = builds.relational_star(records, play_rows)
    return builds.write_star(star, new_output_dir(spark, "relational-star"))


def relational_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Keyed star load; returns the songplays table as stored."""
    paths = relational_star_build(spark, root)
    return spark.read.parquet(paths["songplays"])


def songplay_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Plays that the keyed load refuses, as stored, with the first constraint each
    one breaks."""
    records, log = raw.song_records(spark, root), raw.activity_log(spark, root)
    play_rows = materialize(facts.play_lines(log), "relational-plays")
    rejects = facts.matched_plays(play_rows, facts.track_catalog(records))[1]
    folder = new_output_dir(spark, "relational-rejects")
    return spark.read.parquet(sinks.write_parquet(rejects, f"{folder}/songplay_rejects"))


def play_track_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every play with at most one catalog song and artist (exact title, artist
    name and length; lowest song_id), NULL ids when nothing matches."""
    records = raw.song_records(spark, root)
    play_rows = facts.play_lines(raw.activity_log(spark, root), ["page", "song", "artist", "length", *LINEAGE])
    looked = facts.lookup_tracks(play_rows, facts.track_catalog(records))
    return looked.select(*LINEAGE, "song_id", "artist_id")


def unmatched_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Played tracks the catalog cannot resolve, with plays and listeners."""
    records = raw.song_records(spark, root)
    play_rows = facts.play_lines(raw.activity_log(spark, root),
                                 ["page", "song", "artist", "length", "userId", *LINEAGE])
    looked = facts.lookup_tracks(play_rows, facts.track_catalog(records))
    misses = looked.where(F.col("song_id").isNull())
    return misses.groupBy("song", "artist", exact_decimal("length").alias("length")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    """The loaded plays without their ids, which counts don't need."""
    catalog = facts.track_catalog(raw.song_records(spark, root))
    return facts.matched_plays(facts.play_lines(raw.activity_log(spark, root)), catalog)[0]


def plays_by_user_agent(spark: SparkSession, root: str) -> DataFrame:
    """Loaded plays per raw user-agent string, NULL last."""
    return (_fact(spark, root).groupBy("user_agent").agg(F.count(F.lit(1)).alias("plays"))
            .orderBy(F.col("user_agent").asc_nulls_last()))


def plays_by_song(spark: SparkSession, root: str) -> DataFrame:
    """Loaded plays per song id, by song id."""
    return _fact(spark, root).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays")).orderBy("song_id")


def plays_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Loaded plays per artist id, by artist id."""
    return _fact(spark, root).groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays")).orderBy("artist_id")


def free_plays_per_session(spark: SparkSession, root: str) -> DataFrame:
    """Free-tier loaded plays per session."""
    return (_fact(spark, root).where(F.col("level") == "free").groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("plays")))


def star_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules evaluated over a freshly loaded keyed star."""
    paths = relational_star_build(spark, root)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    return quality_report(tables, raw.quality_rules(spark, root))


def star_quality_gate(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Evaluate the quality rules over the keyed star.  The report and the run's status are
    stored under ``folder``, and the report is returned whether or not all checks passed."""
    folder = folder or new_output_dir(spark, "quality-gate")
    paths = relational_star_build(spark, root)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    run = paths["songplays"].split("/")[-2]
    record_run(quality_report(tables, raw.quality_rules(spark, root)), folder, run)
    return spark.read.parquet(f"{folder}/quality_report/run={run}")


def checked_fact(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The keyed star's fact for loads that depend on the gate: an error that names the
    failed checks if there are any."""
    enforce(star_quality_gate(spark, root, folder))
    return relational_star_load(spark, root)


def _warehouse(spark: SparkSession, root: str) -> builds.Star:
    folder = new_output_dir(spark, "warehouse-star")
    staged_songs, staged_events = builds.stage_warehouse(raw.song_records(spark, root),
                                                         raw.activity_log(spark, root), folder)
    star = builds.warehouse_star(staged_songs, staged_events)
    paths = builds.write_star(star, folder)
    return builds.Star(*(spark.read.parquet(paths[n]) for n in ["songplays", "users", "songs", "artists", "time"]))


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage songs and events, fill the star set-wise (plays matched to staged
    songs on artist name) and return the stored fact."""
    return _warehouse(spark, root).songplays


def time_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of the set-wise load: one row per fact row, Sunday = 0.

    Built in one plan from the staged inputs, without storing the star.  A play's calendar
    row is worked out once and copied to each of its fact rows."""
    staged_songs = stage_songs(raw.song_records(spark, root))
    staged_events = stage_events(raw.activity_log(spark, root))
    calendar = dims.calendar_row("start_time", "sun0")[1:]
    return dims.time_from_fact(builds.warehouse_star(staged_songs, staged_events, calendar).songplays, "sun0")


def lake_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the Parquet lake (plays matched to songs by title) and return the
    fact as read back from its partitioned folder."""
    folder = new_output_dir(spark, "lake")
    paths = builds.lake_star(raw.song_records(spark, root), raw.activity_log(spark, root), folder)
    return builds.read_lake_fact(spark, paths["songplays"])


def month_partition_read(spark: SparkSession, root: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Write the lake fact partitioned by (year, month), then read one
    year-month back, listing and reading only that partition's folder."""
    folder = new_output_dir(spark, "lake-fact")
    fact = facts.lake_fact(raw.activity_log(spark, root), raw.song_records(spark, root))
    path = sinks.write_once(fact, f"{folder}/songplays", builds.LAKE_LAYOUT["songplays"], spread=False)
    return builds.read_lake_fact(spark, path, year, month)


def song_record_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage raw song records into a cleaned table and return it as stored."""
    path = new_output_dir(spark, "staging-songs")
    stage_songs(raw.song_records(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def log_record_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw activity log into a typed, cleaned events table."""
    path = new_output_dir(spark, "staging-events")
    stage_events(raw.activity_log(spark, root)).write.parquet(path)
    return spark.read.parquet(path)

_WAREHOUSE_STAGING_SQL = """
staged_songs AS (
  SELECT src_file, src_line,
    CASE WHEN regexp_matches(song_id, '\\S') THEN song_id END AS song_id,
    CASE WHEN regexp_matches(artist_id, '\\S') THEN artist_id END AS artist_id,
    CASE WHEN regexp_matches(artist_name, '\\S') THEN artist_name END AS artist_name
  FROM (SELECT DISTINCT ON (src_file, src_line) * FROM song_records)
), staged_plays AS (
  SELECT src_file, src_line, epoch_ms(ts) AS start_time,
    CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END AS user_id,
    CASE WHEN regexp_matches(level, '\\S') THEN level END AS level, sessionId AS session_id,
    CASE WHEN regexp_matches(location, '\\S') THEN location END AS location,
    CASE WHEN regexp_matches(userAgent, '\\S') THEN userAgent END AS user_agent,
    CASE WHEN regexp_matches(artist, '\\S') THEN artist END AS artist_name
  FROM (SELECT DISTINCT ON (src_file, src_line) * FROM activity_log) WHERE page = 'NextSong'
), pairs AS (
  SELECT p.start_time, CAST(p.user_id AS VARCHAR) AS user_id, p.level, s.song_id, s.artist_id,
    CAST(p.session_id AS VARCHAR) AS session_id, p.location, p.user_agent,
    p.src_file AS pf, p.src_line AS pl, s.src_file AS sf, s.src_line AS sl
  FROM staged_plays p JOIN staged_songs s ON p.artist_name = s.artist_name
  WHERE p.start_time IS NOT NULL AND p.user_id IS NOT NULL AND p.level IS NOT NULL
    AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL AND p.session_id IS NOT NULL
), fact AS (
  SELECT CAST(row_number() OVER (ORDER BY start_time, pf, pl, sf, sl) - 1 AS BIGINT) AS songplay_id, *
  FROM pairs
)"""

WAREHOUSE_STAR_LOAD_SQL = "WITH " + _WAREHOUSE_STAGING_SQL.strip() + """
SELECT songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM fact
"""

TIME_FROM_FACT_SQL = "WITH " + _WAREHOUSE_STAGING_SQL.strip() + """
SELECT songplay_id AS time_id, start_time, CAST(hour(start_time) AS INTEGER) AS hour,
  CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
  CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
  CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM fact
"""

_LAKE_SQL = """
songs AS (SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration
          FROM song_records),
plays AS (SELECT DISTINCT ON (src_file, src_line) * FROM activity_log WHERE page = 'NextSong'),
fact AS (
  SELECT epoch_ms(p.ts) AS start_time,
    CASE WHEN regexp_full_match(p.userId, '[0-9]+') THEN TRY_CAST(p.userId AS INTEGER) END AS user_id,
    p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
    CAST(year(epoch_ms(p.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(p.ts)) AS INTEGER) AS month
  FROM plays p JOIN songs s ON p.song = s.title
)"""

LAKE_STAR_BUILD_SQL = "WITH " + _LAKE_SQL.strip() + "\nSELECT * FROM fact"

MONTH_PARTITION_READ_SQL = "WITH " + _LAKE_SQL.strip() + "\nSELECT * FROM fact WHERE year = 2024 AND month = 3"


def build_star(spark: SparkSession, root: str, profile: str = "relational") -> dict[str, str]:
    """Build one star-schema variant from the raw inputs into a fresh folder.

    ``relational``: keyed dimensions and exactly matched plays with rejects;
    ``warehouse``: staged inputs, distinct dimensions, plays matched on artist;
    ``lake``: partitioned Parquet folders, plays matched on title."""
    if profile == "relational":
        return relational_star_build(spark, root)
    folder = new_output_dir(spark, f"{profile}-star")
    records, log = raw.song_records(spark, root), raw.activity_log(spark, root)
    if profile == "warehouse":
        staged_songs, staged_events = builds.stage_warehouse(records, log, folder)
        return builds.write_star(builds.warehouse_star(staged_songs, staged_events), folder)
    if profile == "lake":
        return builds.lake_star(records, log, folder)
    raise ValueError(f"unknown star profile {profile!r}")
