"""Equi-joins that attach catalog keys to plays.

All joins are declared as plain equi-joins so Catalyst and AQE pick the
strategy at run time: a broadcast hash join while the catalog side is small,
otherwise a sort-merge join whose skewed partitions (a hot track played
everywhere) AQE splits.  Nothing is broadcast on a guess about its size.
A join that gives far more rows than it reads is dealt out by its pairs
instead (:func:`join_all_pairs`), which sizes of inputs cannot tell.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize
from encore.sinks import setting

# Pairs that one key makes in one place before its rows are divided, and the left rows
# that each place gets at least, so that copies of right rows stay few beside the pairs.
PAIRS_TOGETHER = 500_000
LEFT_ROWS_TOGETHER = 200

# Shuffled size of a catalog's part up to which a task puts it in a hash map.
HASH_MAP_SIZE = "64m"


def _equal(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]):
    # Plain equality: NULL on either side never matches.
    return reduce(lambda a, b: a & b, [left[lk] == right[rk] for lk, rk in pairs])


def join_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Equi-join on (left column, right column) pairs; the right key columns are dropped."""
    joined = left.join(right, _equal(left, right, pairs), how)
    return joined.drop(*[right[rk] for _, rk in pairs])


def store_joined(df: DataFrame, name: str) -> DataFrame:
    """Store the result of a join of many rows with a catalog, and read it back.

    Where each task's part of the catalog is small, it is put in a hash map, so the many
    rows are not sorted, which would spill them to disk when there are more than fit in memory."""
    with setting(df.sparkSession, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", HASH_MAP_SIZE):
        return materialize(df, name)


def unique_lookup(catalog: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Reduce a catalog to one row per key: the values with the smallest first value.

    ``min`` over a struct is a partial aggregate, so a key shared by many
    catalog rows is combined before the shuffle.
    """
    best = catalog.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])) \
        .groupBy(*key).agg(F.min(F.struct(*values)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{v}").alias(v) for v in values])


def lookup_one(left: DataFrame, catalog: DataFrame, pairs: Sequence[tuple[str, str]],
               values: Sequence[str]) -> DataFrame:
    """Attach at most one catalog match per left row, or NULL values without one.

    With several catalog rows for a key, the one with the smallest ``values``
    (first the first value) wins.  The row count of ``left`` is unchanged.
    """
    right = unique_lookup(catalog, [rk for _, rk in pairs], values)
    return join_on(left, right, pairs, "left")


def join_all_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join for keys with many rows on both sides; the right key is dropped.
    Columns of both sides need different names.

    A key makes as many pairs as the product of its rows, so a few keys can hold most of the
    result.  The left rows of such a key are divided among tasks and its right rows copied to
    each.  Only the inputs are shuffled: pairs stay in the task that makes them, grouped by left
    row.  Both inputs are read twice."""
    spark = left.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    left, right = left.where(F.col(left_key).isNotNull()), right.where(F.col(right_key).isNotNull())
    sizes = left.groupBy(F.col(left_key).alias("_key")).agg(F.count(F.lit(1)).alias("_lefts")).join(
        right.groupBy(F.col(right_key).alias("_key")).agg(F.count(F.lit(1)).alias("_rights")), "_key")
    parts = F.least(F.ceil(F.col("_lefts") * F.col("_rights") / PAIRS_TOGETHER), F.ceil(F.col("_lefts") / LEFT_ROWS_TOGETHER))
    busy = F.broadcast(sizes.select("_key", parts.cast("int").alias("_parts")).where(F.col("_parts") > 1))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(busy, F.col(left_key) == F.col("_key"), "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), parts).cast("int").alias("_left_part"))
    copied = right.join(busy, F.col(right_key) == F.col("_key"), "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_right_part"))
    dealt = dealt.repartition(tasks, left_key, "_left_part")
    copied = copied.repartition(tasks, right_key, "_right_part").hint("shuffle_hash")
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_left_part") == F.col("_right_part"))
    return dealt.join(copied, same).drop(right_key, "_left_part", "_right_part")
