"""Listening-analytics jobs over the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans import analytics, cohorts
from encore.sources import raw

_LINES = "(SELECT DISTINCT ON (src_file, src_line) * FROM activity_log)"
_UID = "(CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END)"
_DAY = "CAST(epoch_ms(ts) AS DATE)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT {_UID}) AS active_users,
  count(DISTINCT CASE WHEN page = 'NextSong' THEN {_UID} END) AS listeners,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM {_LINES} WHERE ts IS NOT NULL GROUP BY 1
"""

LEVEL_MIX_BY_DAY_SQL = f"""
SELECT day, level, plays, listeners, plays / sum(plays) OVER (PARTITION BY day) AS share FROM (
  SELECT {_DAY} AS day, level, count(*) AS plays, count(DISTINCT {_UID}) AS listeners
  FROM {_LINES} WHERE page = 'NextSong' AND ts IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2)
"""

SESSION_SUMMARY_SQL = f"""
SELECT {_UID} AS user_id, sessionId AS session_id, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT CASE WHEN page = 'NextSong' THEN row(song, artist) END) AS tracks,
  epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at, max(ts) - min(ts) AS length_ms
FROM {_LINES} WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND {_UID} IS NOT NULL GROUP BY 1, 2
"""

LISTEN_COUNTS_BY_USER_SONG_SQL = f"""
SELECT {_UID} AS user_id, song, artist, count(*) AS plays, epoch_ms(min(ts)) AS first_played,
  epoch_ms(max(ts)) AS last_played
FROM {_LINES} WHERE page = 'NextSong' AND song IS NOT NULL AND {_UID} IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_SONGS_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, song, artist, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, song, artist NULLS LAST) AS rank FROM (
    SELECT {_DAY} AS day, song, artist, count(*) AS plays FROM {_LINES}
    WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10
"""

TOP_ARTISTS_BY_LISTENERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, plays DESC, artist) AS INTEGER) AS rank,
  artist, listeners, plays FROM (
  SELECT artist, count(DISTINCT {_UID}) AS listeners, count(*) AS plays FROM {_LINES}
  WHERE page = 'NextSong' AND artist IS NOT NULL AND {_UID} IS NOT NULL GROUP BY 1)
ORDER BY listeners DESC, plays DESC, artist LIMIT 20
"""

INACTIVITY_SESSIONS_SQL = f"""
WITH l AS (SELECT {_UID} AS user_id, ts, page FROM {_LINES} WHERE ts IS NOT NULL AND {_UID} IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS s
      FROM l),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT user_id, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts)) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM g GROUP BY user_id, sid
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH l AS (SELECT {_UID} AS user_id, level, ts, arrived_at, src_file, src_line FROM {_LINES}
           WHERE ts IS NOT NULL AND level IS NOT NULL AND {_UID} IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(level) OVER w IS NULL OR lag(level) OVER w <> level THEN 1 ELSE 0 END AS s
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, arrived_at, src_file, src_line)),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, arrived_at, src_file, src_line
                             ROWS UNBOUNDED PRECEDING) AS rid FROM m),
r AS (SELECT user_id, rid, any_value(level) AS level, arg_min(ts, row(ts, arrived_at, src_file, src_line)) AS f,
        count(*) AS events FROM g GROUP BY user_id, rid)
SELECT user_id, level, epoch_ms(f) AS valid_from,
  epoch_ms(lead(f) OVER (PARTITION BY user_id ORDER BY rid)) AS valid_to, events FROM r
"""

UPGRADE_FUNNEL_SQL = f"""
WITH l AS (SELECT {_UID} AS user_id, ts, page, level FROM {_LINES} WHERE ts IS NOT NULL AND {_UID} IS NOT NULL),
v AS (SELECT user_id, min(ts) AS t FROM l WHERE page = 'Upgrade' GROUP BY 1),
s AS (SELECT l.user_id, min(l.ts) AS t FROM l JOIN v USING (user_id)
      WHERE l.page = 'Submit Upgrade' AND l.ts >= v.t GROUP BY 1),
p AS (SELECT DISTINCT l.user_id FROM l JOIN s USING (user_id)
      WHERE l.page = 'NextSong' AND l.level = 'paid' AND l.ts > s.t),
c AS (SELECT 1 AS step, 'viewed' AS name, (SELECT count(*) FROM v) AS users
      UNION ALL SELECT 2, 'submitted', (SELECT count(*) FROM s)
      UNION ALL SELECT 3, 'paid_play', (SELECT count(*) FROM p))
SELECT CAST(step AS INTEGER) AS step, name, users,
  CASE WHEN (SELECT count(*) FROM v) > 0 THEN users / (SELECT count(*) FROM v) END AS rate FROM c
"""

CHURNED_USERS_SQL = f"""
WITH l AS (SELECT {_UID} AS user_id, ts, page, level, src_file, src_line FROM {_LINES}
           WHERE ts IS NOT NULL AND {_UID} IS NOT NULL),
c AS (SELECT user_id, min(ts) AS at, arg_min(level, row(ts, src_file, src_line)) AS level FROM l
      WHERE page = 'Cancellation Confirmation' GROUP BY 1)
SELECT c.user_id, epoch_ms(c.at) AS cancelled_at, c.level,
  count(*) FILTER (WHERE l.page = 'NextSong' AND l.ts < c.at) AS plays_before,
  count(DISTINCT CASE WHEN l.ts <= c.at THEN CAST(epoch_ms(l.ts) AS DATE) END) AS active_days
FROM c JOIN l USING (user_id) GROUP BY c.user_id, c.at, c.level
"""

NEXT_SONG_TRANSITIONS_SQL = f"""
WITH l AS (SELECT {_UID} AS user_id, sessionId AS session_id, itemInSession AS item, song, artist, src_file, src_line
           FROM {_LINES} WHERE page = 'NextSong' AND song IS NOT NULL AND sessionId IS NOT NULL
             AND {_UID} IS NOT NULL),
o AS (SELECT user_id, session_id, item, arg_min(struct_pack(song := song, artist := artist), row(src_file, src_line)) AS t FROM l GROUP BY 1, 2, 3),
n AS (SELECT t.song AS from_song, t.artist AS from_artist,
        lead(t) OVER (PARTITION BY user_id, session_id ORDER BY item) AS nx FROM o)
SELECT from_song, from_artist, nx.song AS to_song, nx.artist AS to_artist, count(*) AS transitions
FROM n WHERE nx IS NOT NULL GROUP BY 1, 2, 3, 4
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(isodow(epoch_ms(ts)) - 1 AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour,
  count(*) AS plays
FROM {_LINES} WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2
"""

PAGE_VALUE_COUNTS_SQL = f"""
SELECT page, count(*) AS events FROM {_LINES} WHERE page IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT {_DAY} AS day, count(*) AS lines,
  count(*) FILTER (WHERE epoch_ms(arrived_at) - ts > 7200000) AS late_lines,
  max(epoch_ms(arrived_at) - ts) AS max_lateness_ms
FROM {_LINES} WHERE ts IS NOT NULL GROUP BY 1
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return raw.activity_log(spark, root)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active listeners, playing listeners and plays per UTC day."""
    return analytics.daily_active_users(_log(spark, root))


def level_mix_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Free versus paid plays and listeners per UTC day."""
    return analytics.level_mix_by_day(_log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events, plays, tracks and length of each listening session."""
    return analytics.session_summary(_log(spark, root))


def listen_counts_by_user_song(spark: SparkSession, root: str) -> DataFrame:
    """Plays per listener and track."""
    return analytics.listen_counts_by_user_song(_log(spark, root))


def top_songs_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily top-ten chart of tracks."""
    return analytics.top_songs_per_day(_log(spark, root))


def top_artists_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty artists by distinct listeners."""
    return analytics.top_artists_by_listeners(_log(spark, root))


def inactivity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions rebuilt from thirty-minute gaps in event time."""
    return analytics.inactivity_sessions(_log(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Subscription level of every listener as validity intervals."""
    return analytics.user_level_history(_log(spark, root))


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Upgrade page, submitted upgrade, paid play: listeners at each step."""
    return analytics.upgrade_funnel(_log(spark, root))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who cancelled, with their listening before it."""
    return analytics.churned_users(_log(spark, root))


def next_song_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of which track follows which within sessions."""
    return analytics.next_song_transitions(_log(spark, root))


def plays_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays per weekday and hour of day."""
    return analytics.plays_by_hour_weekday(_log(spark, root))


def page_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per page, highest first."""
    return analytics.page_value_counts(_log(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """How late log lines land, per UTC day."""
    return analytics.late_event_report(_log(spark, root))


LISTENER_RETENTION_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT {_UID} AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM {_LINES} WHERE page = 'NextSong' AND ts IS NOT NULL AND {_UID} IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
c AS (SELECT f.cohort_week, CAST(datediff('day', f.cohort_week, a.week) / 7 AS INTEGER) AS weeks_since,
        count(*) AS listeners FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT c.cohort_week, c.weeks_since, c.listeners, s.listeners AS cohort_size,
  c.listeners / s.listeners AS retention
FROM c JOIN c s ON s.cohort_week = c.cohort_week AND s.weeks_since = 0
"""


def listener_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly listener cohorts and how many of them keep playing."""
    return cohorts.listener_retention_cohorts(_log(spark, root))
