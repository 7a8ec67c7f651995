"""Ordered operations within a key that stay parallel under skew.

A window partitioned by a key alone sorts all of that key's rows in one
task; a listener who produces a third of all events would then stall the
stage.  These helpers split every key into buckets of a monotone bucket
column (for example the hour of the event), run the window inside each
(key, bucket) and carry the needed value across bucket borders through a
small per-bucket table, so the result equals the unsplit window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize

# Default bucket width for epoch-millisecond orders: one hour.
HOUR_MS = 3_600_000


def ms_bucket(ts_ms: str | Column, width_ms: int = HOUR_MS) -> Column:
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.floor(c / F.lit(width_ms))


def with_previous(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                  columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``columns`` within ``key`` under ``order``.

    ``bucket`` must not decrease along ``order``.  Key columns must not be
    NULL.  The first row of a key gets NULLs.
    """
    b = df.withColumn("_b", bucket)
    inner = Window.partitionBy(*key, "_b").orderBy(*order)
    lagged = b.select("*", F.row_number().over(inner).alias("_rn"),
                      *[F.lag(c).over(inner).alias(prefix + c) for c in columns])
    last = b.groupBy(*key, "_b").agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*key).orderBy("_b")
    carry = last.select(*key, "_b", F.lag("_last").over(across).alias("_carry"))
    joined = lagged.join(carry, [*key, "_b"], "left")
    for c in columns:
        joined = joined.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col(f"_carry.{c}"))
                                   .otherwise(F.col(prefix + c)))
    return joined.drop("_b", "_rn", "_carry")


def running_max(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column,
                value: str, out: str) -> DataFrame:
    """Add ``out``: the largest non-NULL ``value`` over rows at or before each
    row within ``key`` (rows equal in ``order`` count as before)."""
    b = df.withColumn("_b", bucket)
    inner = Window.partitionBy(*key, "_b").orderBy(*order).rangeBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    local = b.withColumn("_local", F.max(value).over(inner))
    per_bucket = b.groupBy(*key, "_b").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*key, "_b", F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(carry, [*key, "_b"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_b", "_local", "_carry")


def sessionize(df: DataFrame, key: Sequence[str], ts_ms: str, gap_ms: int, out: str = "session_start",
               bucket_ms: int = HOUR_MS) -> DataFrame:
    """Tag each row with the start time of its inactivity session.

    A session starts at a key's first row and whenever ``ts_ms`` exceeds the
    previous row's by more than ``gap_ms``; rows with equal times stay together.
    """
    bucket = ms_bucket(ts_ms, bucket_ms)
    # The marked rows feed two branches below; store them once.
    prev = materialize(with_previous(df, key, [ts_ms], bucket, [ts_ms], prefix="_prev_"), "sessionize")
    marked = prev.withColumn("_start", F.when(F.col("_prev_" + ts_ms).isNull()
                                              | (F.col(ts_ms) - F.col("_prev_" + ts_ms) > gap_ms),
                                              F.col(ts_ms)))
    return running_max(marked, key, [ts_ms], ms_bucket(ts_ms, bucket_ms), "_start", out) \
        .drop("_prev_" + ts_ms, "_start")
