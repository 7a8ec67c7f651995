"""Keyed merges: first-wins inserts, last-wins upserts and whole-row picks.

Whole rows are picked with ``min_by``/``max_by`` over a struct, never with
``dropDuplicates`` (which keeps an arbitrary row).  Both are partial
aggregates, so a key holding a large share of the rows is combined on the map
side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.keys import no_null_key


def _pick(df: DataFrame, key: Sequence[str], order: Column, last: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    pick = F.max_by if last else F.min_by
    picked = df.groupBy(*key).agg(pick(F.struct(*rest), order).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """The whole first row of each key under ``order``."""
    return _pick(df, key, order, last=False)


def last_per_key(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """The whole last row of each key under ``order``; NULL values win too."""
    return _pick(df, key, order, last=True)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: stored keys keep their row, and a
    new key takes the first row of the batch.  Merging a batch twice changes nothing."""
    fresh = first_per_key(batch, key, order).join(target.select(*key), list(key), "left_anti")
    return target.unionByName(fresh)


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: the last row of each key under
    ``order`` replaces every attribute, NULLs included.  The ordering columns are
    stored with the rows, so merging out of order or twice gives the same table."""
    return last_per_key(target.unionByName(batch), key, order)


def upsert_composite(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """A plain insert into a wide-column table: the row with the same composite
    key is overwritten.  Rows with a NULL key part are refused."""
    valid = batch.where(no_null_key(key))
    return upsert(target, valid, key, order)
