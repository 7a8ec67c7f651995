"""Lookup-table jobs over the CSV event exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import sinks
from encore.plans import lookups
from encore.session import materialize, new_output_dir
from encore.sources import raw
from encore.sources.raw import LINEAGE

_KEPT_SQL = """
kept AS (
  SELECT * FROM (SELECT DISTINCT ON (src_file, src_line) * FROM activity_csv) WHERE artist <> ''
), typed AS (
  SELECT src_file, src_line,
    CASE WHEN regexp_full_match(sessionId, '[0-9]+(\\.0*)?') THEN TRY_CAST(CAST(split_part(sessionId, '.', 1) AS DECIMAL(38,0)) AS INTEGER) END AS session_id,
    CASE WHEN regexp_full_match(itemInSession, '[0-9]+(\\.0*)?') THEN TRY_CAST(CAST(split_part(itemInSession, '.', 1) AS DECIMAL(38,0)) AS INTEGER) END AS item_in_session,
    CASE WHEN regexp_full_match(userId, '[0-9]+(\\.0*)?') THEN TRY_CAST(CAST(split_part(userId, '.', 1) AS DECIMAL(38,0)) AS INTEGER) END AS user_id,
    artist, song, TRY_CAST(length AS FLOAT) AS length, firstName AS first_name, lastName AS last_name
  FROM kept
)"""

CSV_EVENT_CONSOLIDATION_SQL = """
SELECT src_file, src_line, artist, firstName, gender, itemInSession, lastName, length, level, location,
  sessionId, song, userId
FROM (SELECT DISTINCT ON (src_file, src_line) * FROM activity_csv) WHERE artist <> ''
"""

SESSION_ITEMS_TABLE_SQL = "WITH " + _KEPT_SQL.strip() + """
SELECT session_id, item_in_session, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY src_file DESC, src_line DESC) rn
  FROM typed WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL) WHERE rn = 1
"""

LOOKUP_TABLES_BUILD_SQL = "WITH " + _KEPT_SQL.strip() + """
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
                               ORDER BY src_file DESC, src_line DESC) rn
  FROM typed WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL) WHERE rn = 1
"""

LOOKUP_TABLES_REFRESH_SQL = LOOKUP_TABLES_BUILD_SQL

SONG_LISTENERS_TABLE_SQL = "WITH " + _KEPT_SQL.strip() + """
SELECT song, user_id, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY song, user_id ORDER BY src_file DESC, src_line DESC) rn
  FROM typed WHERE user_id IS NOT NULL AND song IS NOT NULL) WHERE rn = 1
"""

SESSION_ITEM_LOOKUP_SQL = ("SELECT artist, song, length FROM (" + SESSION_ITEMS_TABLE_SQL
                           + ") WHERE session_id = 338 AND item_in_session = 4")

SESSION_PLAYLIST_SQL = ("SELECT item_in_session, artist, song, first_name, last_name FROM ("
                        + LOOKUP_TABLES_BUILD_SQL + ") WHERE user_id = 10 AND session_id = 182 "
                        "ORDER BY item_in_session")

SONG_LISTENERS_SQL = ("SELECT user_id, first_name, last_name FROM (" + SONG_LISTENERS_TABLE_SQL
                      + ") WHERE song = 'Lantern Over Copper Tide' ORDER BY user_id")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return lookups.consolidate_events(raw.activity_csv(spark, root, [*LINEAGE, *lookups.CONSOLIDATED]))


def csv_event_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """Write all CSV exports as one fully quoted 11-column event file (a folder
    of part files, each with a header) and return the consolidated rows."""
    events = materialize(_events(spark, root), "consolidated-events")
    sinks.write_quoted_csv(events.select(*lookups.CONSOLIDATED), new_output_dir(spark, "event-datafile"))
    return events


def build_lookup_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Consolidate the exports, write the quoted CSV and the three clustered
    lookup tables, and a small table with row counts before and after."""
    csv_rows = raw.activity_csv(spark, root, [*LINEAGE, *lookups.CONSOLIDATED])
    events = materialize(lookups.consolidate_events(csv_rows), "consolidated-events")
    folder = new_output_dir(spark, "lookup-tables")
    paths = {"event_datafile": sinks.write_quoted_csv(events.select(*lookups.CONSOLIDATED),
                                                      f"{folder}/event_datafile")}
    builders = {"sessions": lookups.sessions_table, "user_sessions": lookups.user_sessions_table,
                "songs_listened": lookups.song_listeners_table}
    for name, build in builders.items():
        key, sort = lookups.CLUSTERING[name]
        paths[name] = sinks.write_clustered(build(events).drop("_order"), f"{folder}/{name}", key, sort)
    before = csv_rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("before").alias("stage"), "rows")
    after = events.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("after").alias("stage"), "rows")
    paths["row_counts"] = sinks.write_parquet(before.unionByName(after), f"{folder}/row_counts")
    return paths


def lookup_tables_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the three lookup tables; returns user_sessions as stored."""
    return spark.read.parquet(build_lookup_tables(spark, root)["user_sessions"])


def session_items_table(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table keyed by (session_id, item_in_session), stored clustered."""
    folder = new_output_dir(spark, "sessions")
    key, sort = lookups.CLUSTERING["sessions"]
    table = lookups.sessions_table(_events(spark, root)).drop("_order")
    return spark.read.parquet(sinks.write_clustered(table, folder, key, sort))


def song_listeners_table(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table keyed by (song, user_id), stored clustered."""
    folder = new_output_dir(spark, "songs-listened")
    key, sort = lookups.CLUSTERING["songs_listened"]
    table = lookups.song_listeners_table(_events(spark, root)).drop("_order")
    return spark.read.parquet(sinks.write_clustered(table, folder, key, sort))


def session_item_lookup(spark: SparkSession, root: str, session_id: int = 338,
                        item_in_session: int = 4) -> DataFrame:
    """Artist, title and length heard at one position of one session.

    The key filter sits on the grouping key, so Catalyst applies it before
    the aggregation and only that key's rows are shuffled."""
    table = lookups.sessions_table(_events(spark, root))
    return table.where((F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session)) \
        .select("artist", "song", "length")


def session_playlist(spark: SparkSession, root: str, user_id: int = 10, session_id: int = 182) -> DataFrame:
    """One listener's session in play order, with the listener's name."""
    table = lookups.user_sessions_table(_events(spark, root))
    return (table.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
            .select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session"))


def song_listeners(spark: SparkSession, root: str, song: str = "Lantern Over Copper Tide") -> DataFrame:
    """Everyone who listened to one song title, by user id."""
    table = lookups.song_listeners_table(_events(spark, root))
    return (table.where(F.col("song") == song).select("user_id", "first_name", "last_name")
            .orderBy("user_id"))


def lookup_tables_refresh(spark: SparkSession, root: str, batches: int = 5) -> DataFrame:
    """Apply the CSV exports to the three lookup tables batch by batch.

    The files are taken in the order of their names, whatever these are, in ``batches``
    groups of as many files; each group is merged into all three tables and every merged
    version is written to a new folder, never over the version it was read from.  Returns
    the final user_sessions table.
    """
    events = materialize(_events(spark, root), "consolidated-events")
    turns = events.select("src_file").distinct().withColumn("_turn", F.ntile(batches).over(Window.orderBy("src_file")))
    turns = materialize(turns, "export-files")
    tables = lookups.empty_tables(spark)
    for turn in range(1, batches + 1):
        batch = events.join(turns.where(F.col("_turn") == turn).select("src_file"), "src_file", "left_semi")
        merged = lookups.refresh_tables(tables, batch)
        folder = new_output_dir(spark, f"lookup-refresh-{turn}")
        tables = {name: spark.read.parquet(sinks.write_parquet(df, f"{folder}/{name}")) for name, df in merged.items()}
    return tables["user_sessions"].drop("_order")
