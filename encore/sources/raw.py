"""The raw inputs of the service as landed tables, one Parquet table each.

``song_records``  one row per record read from a song file;
``activity_log``  one row per line of the hourly JSON activity log;
``activity_csv``  one row per data line of the daily CSV exports (all text);
``load_runs``     requested load windows;
``quality_rules`` data-quality checks on the star tables.

Every reader selects only the columns a job needs, so the Parquet scan reads
those columns alone, and filters given to it reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import materialize

SONG_FIELDS = [
    "song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
    "artist_location", "artist_name", "title", "duration", "year",
]
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]
CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]
LINEAGE = ["src_file", "src_line"]


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one landed table under ``root``, keeping only ``columns``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def song_records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "song_records", columns)


def activity_log(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "activity_log", columns)


def activity_csv(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "activity_csv", columns)


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_runs")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quality_rules")


def distinct_lines(df: DataFrame, list_files: bool = False) -> DataFrame:
    """Each (src_file, src_line) once.

    A file listed twice yields identical copies of its rows, so distinct rows are exact.
    Only the rows of files that hold some line more than once are shuffled and compared;
    the others pass as they are.  To find these files, lines are marked as the bits of one
    number for each 64 lines and counted.  ``df`` must hold LINEAGE and is read three times, so
    filter and prune before calling this, and store the result of an expensive plan first.
    Set ``list_files`` when the result is read several times: these files are then found
    at once and their list is stored, instead of being worked out for each read.
    """
    mark = F.expr("shiftleft(1L, cast(pmod(src_line, 64) as int))")
    counted = df.groupBy("src_file", F.floor(F.col("src_line") / 64)).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_count(F.bit_or(mark)).alias("_lines"))
    repeated = counted.where(F.col("_rows") > F.coalesce("_lines", F.lit(0))).select(F.col("src_file").alias("_file")).distinct()
    repeated = F.broadcast(materialize(repeated, "repeated-files") if list_files else repeated)
    listed = F.col("src_file").eqNullSafe(F.col("_file"))
    return df.join(repeated, listed, "left_anti").unionByName(df.join(repeated, listed, "left_semi").distinct())


def plays(log: DataFrame) -> DataFrame:
    """Log lines that are plays: page exactly 'NextSong' (case-sensitive)."""
    return log.where(F.col("page") == "NextSong")
