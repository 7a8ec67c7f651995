"""Writers: partitioned and plain Parquet, write-once tables, quoted CSV,
clustered layouts, per-batch partitions and JDBC appends."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per output file; keeps files of a hot partition at a sane size.
MAX_RECORDS_PER_FILE = 5_000_000


# Files that a task may hold open at once; with 0 it sorts its rows by folder first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def setting(spark, key: str, value: str):
    """A session setting for the time of a block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def spread_for_write(df: DataFrame, by: Sequence[str], splits: int | None = None) -> DataFrame:
    """Arrange rows for a partitioned write.

    Rows go to an explicit number of tasks by the partition columns and a hash of the
    row, so each folder is written by up to ``splits`` tasks (by default all) and a hot
    partition value is never one task's work.  Nothing is sampled, so the input runs once.
    Give 1 for many small folders.
    """
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.sparkSession.sparkContext.defaultParallelism)
    part = F.pmod(F.xxhash64(*df.columns), F.lit(splits or n))
    return df.repartition(n, *by, part)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", splits: int | None = None) -> str:
    """Replace a Parquet table laid out in folders by the ``by`` columns."""
    (spread_for_write(df, by, splits).write.partitionBy(*by).mode(mode)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path))
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Replace (or append to) an unpartitioned Parquet table."""
    df.write.mode(mode).options(compression="zstd", maxRecordsPerFile=MAX_RECORDS_PER_FILE).parquet(path)
    return path


def write_once(df: DataFrame, path: str, by: Sequence[str] = (), splits: int | None = None, spread: bool = True) -> str:
    """Write a table that must not exist yet; an existing folder is refused.

    Without ``spread`` each task writes the rows it has, unsorted, with a file open for each of
    its folders.  That suits many rows that are spread already, and few folders."""
    writer = (spread_for_write(df, by, splits) if by and spread else df).write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(*by)
    with setting(df.sparkSession, OPEN_FILES, "0" if spread else "16"):
        writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
    return path


# Stands for NULL in a CSV file, where '' is a value of its own.
NO_VALUE = r"\N (no value)"
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": NO_VALUE,
    "encoding": "UTF-8",
}


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with one header line per part file and every field quoted; quotes
    inside values are doubled and blanks, commas and line breaks are kept."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_quoted_csv(spark, path: str, schema: str) -> DataFrame:
    """Read back a folder written by :func:`write_quoted_csv`, value for value."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))


def write_clustered(df: DataFrame, path: str, key: Sequence[str], sort: Sequence[str] = (),
                    buckets: int | None = None, mode: str = "overwrite") -> str:
    """Store rows clustered by ``key`` and sorted by ``key`` then ``sort`` within
    each file, so a lookup on the key touches few files and row groups.  A hot
    key is split at the ``sort`` columns."""
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartitionByRange(n, *key, *sort).sortWithinPartitions(*key, *sort)
    clustered.write.mode(mode).parquet(path)
    return path


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query's rows to a catalog table, casting to its column types."""
    target = df.sparkSession.table(table).schema
    df.to(target).write.insertInto(table)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational database table in batched inserts, one
    connection per task, instead of one statement per row."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)


def reset_tables(spark, namespace: str, specs: dict[str, str], folder: str) -> dict[str, str]:
    """Drop and recreate a namespace's tables, empty and typed; safe to repeat.

    Each table is an external Parquet table at ``folder/<name>``; ``specs``
    maps table names to DDL column lists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    paths = {}
    for name, ddl in specs.items():
        qualified = f"`{namespace}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        paths[name] = f"{folder}/{name}"
        spark.createDataFrame([], ddl).write.mode("overwrite").parquet(paths[name])
        spark.catalog.createTable(f"{namespace}.{name}", path=paths[name], source="parquet", compression="zstd")
    return paths
