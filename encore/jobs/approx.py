"""Approximate analytics, sampling and listener-link jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans import approx
from encore.sources import raw

# Exact counterparts, used to check the approximations.
EXACT_TRACK_PLAYS_SQL = """
SELECT song, artist, count(*) AS plays
FROM (SELECT DISTINCT ON (src_file, src_line) * FROM activity_log)
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1, 2
"""

EXACT_LISTENERS_PER_SONG_SQL = """
SELECT song, artist, count(DISTINCT CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END)
  AS listeners, count(*) AS plays
FROM (SELECT DISTINCT ON (src_file, src_line) * FROM activity_log)
WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1, 2
"""

SHARED_SESSION_GROUPS_SQL = """
WITH RECURSIVE p AS (
  SELECT DISTINCT sessionId AS s, CAST(userId AS INTEGER) AS u FROM activity_log
  WHERE sessionId IS NOT NULL AND regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), e AS (SELECT DISTINCT a.u AS a, b.u AS b FROM p a JOIN p b ON a.s = b.s),
r(node, label) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, r.label FROM r JOIN e ON r.node = e.a
), c AS (SELECT node, min(label) AS g FROM r GROUP BY node)
SELECT node AS user_id, g AS group_id, count(*) OVER (PARTITION BY g) AS group_size FROM c
QUALIFY count(*) OVER (PARTITION BY g) >= 2
"""


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter tracks with estimated plays."""
    return approx.approx_top_tracks(raw.activity_log(spark, root))


def approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners and exact plays per track."""
    return approx.approx_listeners_per_song(raw.activity_log(spark, root))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length percentiles of plays per level."""
    return approx.approx_length_quantiles(raw.activity_log(spark, root))


def page_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    """One-percent audit sample per page, small pages whole."""
    return approx.page_stratified_sample(raw.activity_log(spark, root))


def shared_session_groups(spark: SparkSession, root: str) -> DataFrame:
    """Listeners connected through shared session numbers."""
    return approx.shared_session_groups(raw.activity_log(spark, root))
