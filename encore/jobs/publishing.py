"""Publishing a checked star: readers only ever see tables that passed their checks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import sinks
from encore.operators.quality import QualityCheckFailed, quality_report, record_run
from encore.plans import star as builds
from encore.plans.windows import load_dimension
from encore.session import new_output_dir
from encore.sources import raw

PARENTS_FIRST = ["songs", "artists", "users", "time", "songplays"]
_PUBLISHED = "table_name string, path string, published_at timestamp"


def _publications(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(_PUBLISHED).parquet(f"{folder}/published").where(F.col("table_name") == table)


def is_published(spark: SparkSession, folder: str, table: str) -> bool:
    """Whether the table has a published version."""
    try:
        return not _publications(spark, folder, table).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def published_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The newest published version of a table; an error when there is none."""
    newest = _publications(spark, folder, table).orderBy(F.desc("published_at")).first()
    if newest is None:
        raise QualityCheckFailed(f"table {table} has no published version")
    return spark.read.parquet(newest.path)


def published_parts(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """All published parts of a table that only grows, as one; None before the first."""
    paths = [r.path for r in _publications(spark, folder, table).select("path").distinct().collect()]
    return spark.read.parquet(*paths) if paths else None


def publish(spark: SparkSession, folder: str, paths: dict[str, str]) -> None:
    """Make stored tables the newest versions, all at once: readers see the ones before or these."""
    spark.createDataFrame(sorted(paths.items()), "table_name string, path string") \
        .withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/published")


def load_published_dimension(spark: SparkSession, folder: str, table: str, batch: DataFrame, mode: str,
                             key: list[str] | None = None) -> DataFrame:
    """Replace a published dimension, append to it, merge into it or insert new keys (see
    :func:`~encore.plans.windows.load_dimension`), and return the version published.

    The result is stored beside the version before, which readers keep until it is whole."""
    first = not is_published(spark, folder, table)
    current = batch.limit(0) if first else published_table(spark, folder, table)
    path = sinks.write_parquet(load_dimension(current, batch, mode, key), new_output_dir(spark, table))
    publish(spark, folder, {table: path})
    return spark.read.parquet(path)


def _fill_candidates(spark: SparkSession, root: str, run: str) -> dict[str, DataFrame]:
    """The keyed star in new typed tables, parents before the fact."""
    star = builds.relational_star(*builds.relational_inputs(raw.song_records(spark, root), raw.activity_log(spark, root)))
    rows = {name: star.tables()[name] for name in PARENTS_FIRST}
    namespace = "candidates_" + run[-12:]
    paths = sinks.reset_tables(spark, namespace, {
        name: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) for name, df in rows.items()}, run)
    for name, df in rows.items():
        sinks.insert_select(df, f"{namespace}.{name}")
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def checked_star_publish(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the keyed star into new tables, check them, and publish those that pass.

    A table passes when its own rules do and all tables that it refers to pass.  The
    report and the run's status are stored before anything is published.  Publishing
    adds a line that names the new version, so readers switch at once and the version
    before stays for tables that fail.
    """
    folder = folder or new_output_dir(spark, "checked-star")
    run = new_output_dir(spark, "star-candidates")
    tables = _fill_candidates(spark, root, run)
    rules = raw.quality_rules(spark, root)
    record_run(quality_report(tables, rules), folder, run.split("/")[-1])
    report = spark.read.parquet(f"{folder}/quality_report/run={run.split('/')[-1]}")
    failed = {r.table_name: r.failed for r in report.groupBy("table_name").agg(
        F.count_if(~F.col("passed")).alias("failed")).collect()}
    passed = {name for name in tables if not failed.get(name)}
    refers = [tuple(r) for r in rules.where("ref_table is not null").select("table_name", "ref_table").distinct().collect()]
    while blocked := {name for name, parent in refers if name in passed and parent not in passed}:
        passed -= blocked
    publish(spark, folder, {name: f"{run}/{name}" for name in passed})
    rows = [(name, df.count(), failed.get(name, 0), name in passed,
             0 if _publications(spark, folder, name).isEmpty() else published_table(spark, folder, name).count())
            for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, candidate_rows long, failed_checks long, published boolean, "
                                       "published_rows long")
