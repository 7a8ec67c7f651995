"""Constraint checks: NOT NULL rejection, duplicate keys, orphans and rule reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from encore.operators.keys import no_null_key
from encore.session import materialize


def reject_nulls(df: DataFrame, rules: Sequence[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass every rule and those that fail one.

    ``rules`` are (condition that must hold, reason) in order; a rejected row
    gets the reason of the first rule it fails in column ``reason``.  Kept and
    rejected rows together are exactly the input.
    """
    reason = F.lit(None).cast("string")
    for ok, name in reversed(list(rules)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return kept, rejected


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values found on more than one row (NULL keys are not keys)."""
    present = df.where(no_null_key(key))
    return present.groupBy(*key).count().where(F.col("count") > 1).withColumnRenamed("count", "rows")


# Hashes that are copied to every task; rows are shuffled to look for more of them.
FEW_HASHES = 5_000_000


def split_repeated(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows that no other row equals in ``columns`` (by default all), and the remaining rows.

    Rows are compared by a 64-bit hash, so that only hashes are shuffled.  Different rows
    may share one by chance and are then among the remaining rows, which the caller has to
    compare in full.  ``df`` is read three times."""
    row_hash = F.xxhash64(*(columns or df.columns))
    repeated = materialize(df.groupBy(row_hash.alias("_repeated")).count().where(F.col("count") > 1).select("_repeated"),
                           "repeated-hashes")
    if repeated.count() <= FEW_HASHES:
        repeated = F.broadcast(repeated)
    same = row_hash == F.col("_repeated")
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no equal parent value."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).distinct()
    return child.where(F.col(key).isNotNull()).join(parents, F.col(key) == F.col("_pk"), "left_anti")


def _observed(tables: Mapping[str, DataFrame], specs: Sequence[Row], by: str | None) -> DataFrame:
    """(by, rule_id, observed) of every rule; ``by`` is NULL for tables without that column.
    Rows and NULLs of a table are counted together, in one pass over it."""
    parts = []
    for table, df in tables.items():
        own = [by] if by and by in df.columns else []
        group = F.col(by) if own else F.lit(None)
        rules = [s for s in specs if s.table_name == table]
        counts = {s.rule_id: F.count(F.lit(1)) if s.check_name == "not_empty" else F.count_if(F.col(s.column_name).isNull())
                  for s in rules if s.check_name in ("not_empty", "not_null")}
        if counts:
            values = F.array(*[F.struct(F.lit(i).alias("rule_id"), F.col(f"rule_{i}").alias("observed")) for i in counts])
            parts.append(df.groupBy(*own).agg(*[c.alias(f"rule_{i}") for i, c in counts.items()])
                         .select(group.alias("_by"), F.explode(values).alias("v")).select("_by", "v.*"))
        for s in rules:
            if s.check_name == "unique":
                found = duplicate_keys(df.select(*own, s.column_name), [*own, s.column_name])
            elif s.check_name == "references":
                parent = tables[s.ref_table]
                scope = own if own and by in parent.columns else []
                parents = parent.select(*scope, F.col(s.ref_column).alias(s.column_name)).distinct()
                found = df.select(*own, s.column_name).where(F.col(s.column_name).isNotNull()) \
                    .join(parents, [*scope, s.column_name], "left_anti").withColumn("rows", F.lit(1))
            elif s.check_name in ("not_empty", "not_null"):
                continue
            else:
                raise ValueError(f"unknown check {s.check_name!r}")
            parts.append(found.groupBy(*own).agg(F.sum("rows").alias("observed"))
                         .select(group.alias("_by"), F.lit(s.rule_id).alias("rule_id"), "observed"))
    return reduce(DataFrame.unionByName, parts)


def quality_report(tables: Mapping[str, DataFrame], rules: DataFrame, by: str | None = None,
                   groups: DataFrame | None = None) -> DataFrame:
    """One row per rule: rule_id, table_name, check_name, column_name, observed,
    expected, passed.

    ``not_empty`` counts rows (expected 1, meaning at least one); ``not_null``
    counts NULLs; ``unique`` counts rows whose value occurs more than once;
    ``references`` counts non-NULL child values without a parent.  The rules are
    a short configuration table, so they are read to plan the counts; table rows
    never reach the driver.

    With ``by``, the rows of each value of that column are checked on their own, for
    the values in ``groups``, and the report has that column too.  A table without the
    column is part of every group.
    """
    columns = ["rule_id", "table_name", "check_name", "column_name"]
    specs = rules.select(*columns, "ref_table", "ref_column").orderBy("rule_id").collect()
    listed = rules.select(F.col("rule_id").cast("int").alias("rule_id"), *columns[1:])
    if not specs:
        observed = listed.select("rule_id", F.lit(0).alias("observed"))
    else:
        observed = _observed(tables, specs, by).withColumn("rule_id", F.col("rule_id").cast("int"))
    if by and specs:
        observed = materialize(observed, "quality-counts")
        every = groups.select(by, F.explode(F.array(*[F.lit(s.rule_id).cast("int") for s in specs])).alias("rule_id"))
        shared = observed.where("_by is null").select("rule_id", F.col("observed").alias("_shared"))
        observed = every.join(observed.select(F.col("_by").alias(by), "rule_id", "observed"), [by, "rule_id"], "left") \
            .join(shared, "rule_id", "left").withColumn("observed", F.coalesce("observed", "_shared"))
    not_empty = F.col("check_name") == "not_empty"
    report = listed.join(observed, "rule_id", "left") \
        .withColumn("observed", F.coalesce("observed", F.lit(0)).cast("bigint"))
    return report.select(
        *([by] if by and specs else []), *columns, "observed",
        F.when(not_empty, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("expected"),
        F.when(not_empty, F.col("observed") >= 1).otherwise(F.col("observed") == 0).alias("passed"),
    )


class QualityCheckFailed(RuntimeError):
    """Raised when a data-quality gate finds a failing check."""


def record_run(report: DataFrame, folder: str, run: str) -> str:
    """Store a report, then the run's status: 'failed' when any check did not pass."""
    report.write.parquet(f"{folder}/quality_report/run={run}")
    failed = report.sparkSession.read.parquet(f"{folder}/quality_report/run={run}").where(~F.col("passed")).count()
    status = "failed" if failed else "passed"
    report.sparkSession.createDataFrame([(run, status, failed)], "run string, status string, failed_checks long") \
        .coalesce(1).write.mode("append").parquet(f"{folder}/run_log")
    return status


def enforce(report: DataFrame) -> DataFrame:
    """Fail when any check of a (small) quality report did not pass."""
    failed = report.where(~F.col("passed")).select("rule_id", "table_name", "check_name", "column_name",
                                                   "observed").collect()
    if failed:
        raise QualityCheckFailed(f"{len(failed)} quality checks failed: {failed}")
    return report
