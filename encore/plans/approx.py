"""Approximate answers with bounded memory: heavy hitters, distinct counts,
quantiles, and a stratified sample.

Each uses a mergeable sketch built inside Spark's aggregation, so partial
sketches are combined on the map side and the state per group stays small
however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import whole_number
from encore.operators.graph import connected_components
from encore.plans.analytics import is_play, lines

TRACK = "struct<song:string,artist:string>"


def approx_top_tracks(log: DataFrame, support: float = 0.002, max_items: int = 16384) -> DataFrame:
    """Tracks played by more than about ``support`` of all plays, with estimated plays.

    A frequent-items sketch tracking ``max_items`` counters estimates each
    count within a few ten-thousandths of the total.  Tracks above
    ``0.75 * support`` of the plays are reported, so every track above the
    support is found and none far below it appears.
    """
    rows = lines(log, ["page", "song", "artist"], is_play() & F.col("song").isNotNull())
    key = F.to_json(F.struct("song", "artist"))
    k = int(2 / support)
    summary = rows.select(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(_key, {k}, {max_items})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t"))
    tracks = items.select("n", F.from_json(F.col("t.item"), TRACK).alias("track"),
                          F.col("t.count").cast("double").alias("estimated_plays"))
    return tracks.where(F.col("estimated_plays") > F.col("n") * (0.75 * support)).select(
        F.col("track.song").alias("song"), F.col("track.artist").alias("artist"), "estimated_plays")


def approx_listeners_per_song(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per track: distinct listeners estimated with an HLL sketch, exact plays.

    The sketch keeps exact lists for small groups and switches to ``2**lg_k``
    registers for large ones (relative error about 0.8% at lg_k = 14)."""
    rows = lines(log, ["page", "song", "artist", "userId"], is_play() & F.col("song").isNotNull())
    per_track = rows.groupBy("song", "artist").agg(
        F.hll_sketch_agg(whole_number("userId"), lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("plays"))
    return per_track.select("song", "artist", F.hll_sketch_estimate("_sketch").cast("double")
                            .alias("estimated_listeners"), "plays")


def approx_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of played length per level; exact plays."""
    rows = lines(log, ["page", "length", "level"],
                 is_play() & F.col("length").isNotNull() & F.col("level").isNotNull())
    q = rows.groupBy("level").agg(
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("plays"))
    return q.select("level", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "plays")


def uniform(*cols: str, seed: int = 17):
    """A repeatable pseudo-random number in [0, 1) derived from the given columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def page_stratified_sample(log: DataFrame, fraction: float = 0.01, keep_whole_below: int = 1000,
                           seed: int = 17) -> DataFrame:
    """A ``fraction`` sample of lines per page; pages with fewer than
    ``keep_whole_below`` lines are kept whole.

    Each line is kept independently by a hash of its (src_file, src_line), so
    the sample is the same on every run and after any task retry.
    """
    rows = lines(log, ["page", "ts", "userId"])
    sizes = rows.groupBy("page").agg(F.count(F.lit(1)).alias("_n"))
    sized = rows.join(sizes, rows["page"].eqNullSafe(sizes["page"])).drop(sizes["page"])
    keep = (F.col("_n") < keep_whole_below) | (uniform("src_file", "src_line", seed=seed) < fraction)
    return sized.where(keep).select("src_file", "src_line", "page", "ts", F.col("userId").alias("user_id"))


def shared_session_groups(log: DataFrame) -> DataFrame:
    """Listeners linked through shared session numbers, with their group.

    Each session links its listeners to the session's smallest listener id (a
    star, never all pairs); groups are the connected components."""
    uid = whole_number("userId")
    pairs = log.select("sessionId", uid.alias("user_id")) \
        .where(F.col("sessionId").isNotNull() & F.col("user_id").isNotNull()).distinct()
    hub = pairs.groupBy("sessionId").agg(F.min("user_id").alias("hub"))
    edges = pairs.join(hub, "sessionId").where(F.col("user_id") != F.col("hub")) \
        .select(F.col("user_id").alias("src"), F.col("hub").alias("dst")).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").cast("int").alias("user_id"), F.col("component").cast("int").alias("group_id"),
        "group_size")
