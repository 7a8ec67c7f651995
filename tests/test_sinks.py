"""Round trips through the writers and readers."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from encore import sinks
from encore.session import shared_dir


def fresh(spark, name):
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:8]}")


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_quoted_csv_round_trip(spark):
    # made-up values with quotes, commas, blanks and a line break
    rows = [('a"b,c', " x "), ("line\nbreak", ""), ("é ü", "plain")]
    df = spark.createDataFrame(rows, "a string, b string")
    path = sinks.write_quoted_csv(df, fresh(spark, "csv"))
    text = "".join(open(os.path.join(local(path), f), encoding="utf-8").read()
                   for f in os.listdir(local(path)) if f.endswith(".csv"))
    assert '"a""b,c"' in text and '" x "' in text
    back = sinks.read_quoted_csv(spark, path, "a string, b string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_write_once_refuses_existing_folder(spark):
    df = spark.createDataFrame([(1, 2024)], "v int, year int")
    path = sinks.write_once(df, fresh(spark, "once"), ["year"])
    with pytest.raises(AnalysisException):
        sinks.write_once(df, path, ["year"])


def test_rows_that_are_spread_already_are_written_unshuffled(spark):
    df = spark.range(0, 400, 1, 2).selectExpr("id", "cast(id % 2 as int) year")
    path = sinks.write_once(df, fresh(spark, "spread"), ["year"], spread=False)
    back = spark.read.parquet(path)
    assert sorted(r.id for r in back.collect()) == list(range(400))
    assert back.where("year = 1").select("_metadata.file_name").distinct().count() == 2  # one file for each task
    assert spark.conf.get(sinks.OPEN_FILES) == "0"


def test_partition_values_keep_text_with_a_schema(spark):
    df = spark.createDataFrame([(1, "007"), (2, ""), (3, None)], "v int, artist_id string")
    path = sinks.write_partitioned(df, fresh(spark, "parts"), ["artist_id"])
    back = spark.read.schema("v int, artist_id string").parquet(path)
    assert {r.v: r.artist_id for r in back.collect()} == {1: "007", 2: None, 3: None}


def test_clustered_write_sorts_within_files(spark):
    df = spark.createDataFrame([(k % 3, k) for k in range(50)], "s int, i int")
    path = sinks.write_clustered(df, fresh(spark, "clustered"), ["s"], ["i"], buckets=3)
    for f in os.listdir(local(path)):
        if f.endswith(".parquet"):
            part = spark.read.parquet(os.path.join(path, f)).collect()
            assert part == sorted(part, key=lambda r: (r.s, r.i))
