"""Edge cases of the column functions, merges and constraint checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from encore.functions import (
    blank_to_null, calendar_parts, cast_value, timestamp_text, epoch_ms_to_second, epoch_ms_to_timestamp, hash_key, round_to_scale,
    truncate_to_width, weekday_number, whole_number,
)
from encore.operators.merge import first_per_key, insert_if_absent, last_per_key, upsert
from encore.operators.quality import duplicate_keys, orphan_keys, reject_nulls


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_epoch_conversion_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, epoch_ms_to_timestamp("v"), 1704067207979, "v long") == \
                dt.datetime(2024, 1, 1, 0, 0, 7, 979000)
            assert one(spark, epoch_ms_to_second("v"), 1704067207979, "v long") == dt.datetime(2024, 1, 1, 0, 0, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5, 0),)], "t timestamp_ntz")
    row = df.select(*[v.alias(k) for k, v in calendar_parts("t").items()]).first()
    assert (row.week, row.year, row.month, row.day, row.hour) == (1, 2018, 12, 31, 5)


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7),)], "t timestamp_ntz")  # a Sunday
    row = df.select(*[weekday_number("t", c).alias(c) for c in ["mon0", "sun1", "sun0"]]).first()
    assert (row.mon0, row.sun1, row.sun0) == (6, 1, 0)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(200.5,), (200.49,), (-0.5,), (None,)], "v double")
    assert [r.out for r in df.select(round_to_scale("v").alias("out")).collect()] == \
        [Decimal(201), Decimal(200), Decimal(-1), None]


def test_blank_to_null_keeps_padded_text(spark):
    df = spark.createDataFrame([("",), ("   ",), (" a ",), (None,)], "v string")
    assert [r.out for r in df.select(blank_to_null("v").alias("out")).collect()] == [None, None, " a ", None]


def test_truncate_to_width_keeps_whole_characters(spark):
    two_byte = "a" + "é" * 300
    four_byte = "a" + "\U0001F600" * 300
    df = spark.createDataFrame([(two_byte,), (four_byte,), ("short",)], "v string")
    out = [r.out for r in df.select(truncate_to_width("v").alias("out")).collect()]
    assert len(out[0].encode()) == 255 and two_byte.startswith(out[0])
    assert len(out[1].encode()) == 253 and four_byte.startswith(out[1])
    assert out[2] == "short"


def test_hash_key(spark):
    df = spark.createDataFrame([(12, dt.datetime(2024, 1, 7, 1, 2, 3)), (None, dt.datetime(2024, 1, 7))],
                               "s int, t timestamp_ntz")
    out = [r.out for r in df.select(hash_key("s", "t").alias("out")).collect()]
    assert out == ["e6af52c31967bf48974d463d379b5ca6", None]


def test_whole_number(spark):
    df = spark.createDataFrame([("39",), ("",), ("7",), ("12.0",), ("1.5",), (" 3",), (None,), ("007",)], "v string")
    plain = [r.out for r in df.select(whole_number("v").alias("out")).collect()]
    spread = [r.out for r in df.select(whole_number("v", allow_fraction_zero=True).alias("out")).collect()]
    assert plain == [39, None, 7, None, None, None, None, 7]
    assert spread == [39, None, 7, 12, None, None, None, 7]


def test_first_and_last_wins(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (2, 5, "b")], "k int, seq int, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], F.col("seq")).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], F.col("seq")).collect()}
    assert first == {1: "a", 2: "b"} and last == {1: None, 2: "b"}


def test_merges_are_idempotent(spark):
    target = spark.createDataFrame([(1, 0, "old")], "k int, seq int, v string")
    batch = spark.createDataFrame([(1, 3, "new"), (2, 4, "x"), (2, 5, "y")], "k int, seq int, v string")
    once = insert_if_absent(target, batch, ["k"], F.col("seq"))
    twice = insert_if_absent(once, batch, ["k"], F.col("seq"))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.k: r.v for r in once.collect()} == {1: "old", 2: "x"}
    up = upsert(target, batch, ["k"], F.col("seq"))
    assert {r.k: r.v for r in upsert(up, batch, ["k"], F.col("seq")).collect()} == {1: "new", 2: "y"}


def test_reject_nulls_keeps_first_reason_and_all_rows(spark):
    df = spark.createDataFrame([(1, None, None), (2, "a", None), (3, "a", "b")], "id int, x string, y string")
    kept, rejected = reject_nulls(df, [(F.col("x").isNotNull(), "no_x"), (F.col("y").isNotNull(), "no_y")])
    assert [r.id for r in kept.collect()] == [3]
    assert {r.id: r.reason for r in rejected.collect()} == {1: "no_x", 2: "no_y"}


def test_duplicate_and_orphan_keys(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [(r.k, r.rows) for r in duplicate_keys(child, ["k"]).collect()] == [("a", 2)]
    assert [r.k for r in orphan_keys(child, parent, "k").collect()] == ["b"]


def test_cast_value_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("26",), ("26.0",), ("",), ("x",)], "v string")
    assert [r.out for r in df.select(cast_value("v", "int").alias("out")).collect()] == [26, None, None, None]


def test_zone_less_text_and_parts_inside_a_daylight_saving_gap(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 02:30:05.070 on 2024-03-10 does not exist in that zone's local time
        df = spark.createDataFrame([(12, 1710037805070)], "s int, ts long")
        start = epoch_ms_to_timestamp("ts")
        row = df.select(timestamp_text(start, millis=True).alias("text"), F.hour(start).alias("hour"),
                        hash_key("s", epoch_ms_to_second("ts")).alias("key")).first()
        assert row.text == "2024-03-10 02:30:05.070" and row.hour == 2
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = df.select(hash_key("s", epoch_ms_to_second("ts")).alias("key")).first().key
        assert row.key == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_a_number_before_a_line_break_is_not_a_number(spark):
    df = spark.createDataFrame([("12\n",), ("12.0\n",), ("12",)], "t string")
    rows = df.select(whole_number("t").alias("a"), whole_number("t", allow_fraction_zero=True).alias("b")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (12, 12)]
