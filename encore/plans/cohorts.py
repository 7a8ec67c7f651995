"""Listener retention by cohort: of the listeners whose first play fell in a
given week, how many played again in each later week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import epoch_ms_to_timestamp
from encore.plans.analytics import is_play, lines, uid


def listener_retention_cohorts(log: DataFrame) -> DataFrame:
    """One row per (cohort week, weeks since) with the listeners who played.

    Weeks start on Monday (UTC).  Each listener is reduced to distinct active
    weeks first, so a heavy listener adds one row per week to the shuffle."""
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    week = F.date_sub(day, F.weekday(day))
    rows = lines(log, ["ts", "userId", "page"], is_play() & F.col("ts").isNotNull()).where(uid().isNotNull())
    active = rows.select(uid().alias("user_id"), week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    tagged = active.join(first, "user_id").withColumn(
        "weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
    counts = tagged.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("listeners"))
    sizes = counts.where(F.col("weeks_since") == 0).select("cohort_week", F.col("listeners").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").withColumn("retention", F.col("listeners") / F.col("cohort_size"))
