"""Query-specific lookup tables built from the CSV event exports.

Each table is keyed for exactly one question (a wide-column design): the
track at a session position, a listener's session playlist, and the
listeners of a song.  A later row with the same key overwrites the earlier
one, as a plain insert into such a table does; rows are ordered by
(src_file, src_line), and that order is stored with each row so batches can
be merged in any grouping with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import whole_number
from encore.operators.keys import no_null_key
from encore.operators.merge import last_per_key, upsert_composite
from encore.sources.raw import LINEAGE, distinct_lines

CONSOLIDATED = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
                "sessionId", "song", "userId"]


def file_order():
    """Export order of a row: file, then line."""
    return F.struct(F.col("src_file"), F.col("src_line"))

SESSION_KEY = ["session_id", "item_in_session"]
USER_SESSION_KEY = ["user_id", "session_id", "item_in_session"]
LISTENER_KEY = ["song", "user_id"]


def consolidate_events(csv_rows: DataFrame) -> DataFrame:
    """One 11-column table of the export lines that name an artist.

    Only an artist that is exactly '' is dropped; blanks-only artists stay and
    the page is not tested.  Values are kept byte for byte.
    """
    kept = csv_rows.select(*LINEAGE, *CONSOLIDATED).where(F.col("artist") != "")
    return distinct_lines(kept)


def typed_events(events: DataFrame) -> DataFrame:
    """Consolidated events with numbers parsed ('12' and '12.0' give 12)."""
    return events.select(
        *LINEAGE,
        whole_number("sessionId", allow_fraction_zero=True).alias("session_id"),
        whole_number("itemInSession", allow_fraction_zero=True).alias("item_in_session"),
        whole_number("userId", allow_fraction_zero=True).alias("user_id"),
        "artist", "song", F.col("length").try_cast("float").alias("length"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
    )


def _ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns, file_order().alias("_order"))


def sessions_rows(events: DataFrame) -> DataFrame:
    return _ordered(typed_events(events), [*SESSION_KEY, "artist", "song", "length"])


def user_sessions_rows(events: DataFrame) -> DataFrame:
    return _ordered(typed_events(events), [*USER_SESSION_KEY, "artist", "song", "first_name", "last_name"])


def listeners_rows(events: DataFrame) -> DataFrame:
    return _ordered(typed_events(events), [*LISTENER_KEY, "first_name", "last_name"])


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    return last_per_key(rows.where(no_null_key(key)), key, F.col("_order"))


def sessions_table(events: DataFrame) -> DataFrame:
    """Last row per (session_id, item_in_session): artist, song, length."""
    return _latest(sessions_rows(events), SESSION_KEY)


def user_sessions_table(events: DataFrame) -> DataFrame:
    """Last row per (user_id, session_id, item_in_session): artist, song and name."""
    return _latest(user_sessions_rows(events), USER_SESSION_KEY)


def song_listeners_table(events: DataFrame) -> DataFrame:
    """Last row per (song, user_id): the listener's name; repeat listens collapse."""
    return _latest(listeners_rows(events), LISTENER_KEY)


LOOKUP_TABLES = {
    "sessions": (sessions_rows, SESSION_KEY, ["item_in_session"]),
    "user_sessions": (user_sessions_rows, USER_SESSION_KEY, ["item_in_session"]),
    "songs_listened": (listeners_rows, LISTENER_KEY, ["user_id"]),
}
CLUSTERING = {
    "sessions": (["session_id"], ["item_in_session"]),
    "user_sessions": (["user_id", "session_id"], ["item_in_session"]),
    "songs_listened": (["song"], ["user_id"]),
}


def refresh_tables(current: dict[str, DataFrame], batch_events: DataFrame) -> dict[str, DataFrame]:
    """Merge one batch of consolidated events into all three tables.

    Rows with a NULL key part are refused; a row replaces the stored row with
    the same key when it comes later in (src_file, src_line) order.
    """
    merged = {}
    for name, (rows_of, key, _) in LOOKUP_TABLES.items():
        merged[name] = upsert_composite(current[name], rows_of(batch_events), key, F.col("_order"))
    return merged


def empty_tables(spark) -> dict[str, DataFrame]:
    schemas = {
        "sessions": "session_id int, item_in_session int, artist string, song string, length float",
        "user_sessions": ("user_id int, session_id int, item_in_session int, artist string, song string, "
                          "first_name string, last_name string"),
        "songs_listened": "song string, user_id int, first_name string, last_name string",
    }
    order = ", _order struct<src_file:string,src_line:int>"
    return {n: spark.createDataFrame([], s + order) for n, s in schemas.items()}
