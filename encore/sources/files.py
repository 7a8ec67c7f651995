"""Readers for raw files as they are delivered: JSON Lines song and log files, CSV exports.

Fields are found by path, by name or by position, and typed on the way.  Lineage columns
come from the file metadata Spark exposes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from encore.functions import blank_to_null, epoch_ms_to_timestamp, nan_to_null, truncate_to_width
from encore.sinks import CSV_OPTIONS

# Read schema of a song file record.
SONG_FILE_SCHEMA = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, year int"
)
# Read schema of an activity-log line; ids are read as text so quoted and bare
# numbers both survive.
LOG_FILE_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration bigint, "
    "sessionId int, song string, status int, ts bigint, userAgent string, userId string"
)
CORRUPT = "_corrupt_record"


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the source file and an arrival sequence that keeps line order
    across the splits of one file."""
    return df.withColumns({
        "src_file": F.col("_metadata.file_path"),
        "seq": F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                        F.monotonically_increasing_id()),
    })


def scan_json(spark: SparkSession, glob: str, schema: str | StructType) -> DataFrame:
    """JSON Lines under a glob with a fixed schema.  Extra keys are ignored, a
    value of the wrong type becomes NULL and an unreadable line keeps its text
    in ``_corrupt_record``."""
    full = schema if isinstance(schema, StructType) else StructType.fromDDL(f"{schema}, {CORRUPT} string")
    if isinstance(schema, StructType) and CORRUPT not in schema.fieldNames():
        full = StructType(schema.fields).add(CORRUPT, "string")
    df = (spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
          .json(glob))
    return with_lineage(df)


def scan_json_tree(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> DataFrame:
    """Every ``*.json`` file at any depth under ``root``, with the fields ``names`` or those of all files.

    Values are read as text, so files that disagree on a field's type load together.
    Give ``names`` where they are known: to find the fields, all files are read once more."""
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.json", primitivesAsString="true")
    if names is not None:
        reader = reader.schema(StructType([StructField(name, StringType()) for name in names]))
    return with_lineage(reader.json(root))


def _typed(text: Column, kind: str, width: int | None) -> Column:
    """Text as a value of the given type; what does not convert, NaN included, is NULL.
    With a ``width``, text is cleaned: blank becomes NULL, the rest is cut to so many bytes."""
    if kind == "string":
        return text if width is None else truncate_to_width(blank_to_null(text), width)
    if kind == "timestamp_ntz":
        return epoch_ms_to_timestamp(text.try_cast("bigint"))
    value = text.try_cast(kind)
    return nan_to_null(value) if kind in ("double", "float") else value


def stage_json_by_paths(spark: SparkSession, src: str, spec: Sequence[tuple[str, str, str]],
                        width: int | None = 256) -> DataFrame:
    """Load JSON by paths: the n-th JSON path fills the n-th target column.

    ``spec`` holds (JSON path such as ``$.user.id``, column, type).  A ``timestamp_ntz``
    is read from epoch milliseconds.  Each line is parsed once; a line that is not JSON
    gives a row of NULLs.  ``width`` None keeps text exactly."""
    parsed = spark.read.option("recursiveFileLookup", "true").text(src).select(F.try_parse_json("value").alias("line"))
    return parsed.select(*[_typed(F.try_variant_get("line", path, "string"), kind, width).alias(name)
                           for path, name, kind in spec])


def stage_json_by_name(spark: SparkSession, src: str, spec: Sequence[tuple[str, str]],
                       aliases: dict[str, str] | None = None, width: int | None = 256) -> DataFrame:
    """Load a tree of JSON files by matching keys to column names.

    ``spec`` holds (column, type); ``aliases`` names the key of a column that is called
    otherwise in the files.  A column whose key no file has is NULL."""
    keys = {name: (aliases or {}).get(name, name) for name, _ in spec}
    found = scan_json_tree(spark, src, dict.fromkeys(keys.values()))
    return found.select(*[_typed(F.col(f"`{keys[name]}`"), kind, width).alias(name) for name, kind in spec])


def scan_csv_files(spark: SparkSession, root: str, columns: int, glob: str = "*.csv") -> DataFrame:
    """Many UTF-8 CSV files under ``root`` as text columns ``_c0``, ``_c1``, ... with their
    ``src_file``.  The header of each file is skipped, whatever it names the columns.

    Quoted line breaks need multi-line parsing, which reads each file whole;
    keep export files moderately sized."""
    schema = ", ".join(f"_c{k} string" for k in range(columns))
    df = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", enforceSchema="true", recursiveFileLookup="true",
                                           pathGlobFilter=glob).csv(root)
    return df.withColumn("src_file", F.col("_metadata.file_path"))
