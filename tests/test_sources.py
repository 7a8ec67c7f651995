"""File readers: JSON and CSV files as they are delivered, and the history read from them."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from encore import sinks
from encore.jobs.history import _plays, unified_history
from encore.session import shared_dir
from encore.sources import files, raw


def folder(spark, name):
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:8]}")
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(local)
    return path, local


def test_scan_json_typed_ids_and_corrupt_lines(spark):
    path, local = folder(spark, "json")
    # made-up log lines: quoted, empty and bare ids, and one broken line
    with open(os.path.join(local, "part.json"), "w") as fh:
        fh.write('{"userId": "39", "page": "NextSong"}\n{"userId": "", "page": "Home"}\n'
                 '{"userId": 7, "page": "NextSong", "extra": 1}\n{broken\n')
    df = files.scan_json(spark, path, files.LOG_FILE_SCHEMA).cache()
    rows = df.select("userId", "_corrupt_record").collect()
    assert [r.userId for r in rows if r._corrupt_record is None] == ["39", "", "7"]
    assert sum(1 for r in rows if r._corrupt_record is not None) == 1
    assert df.select("src_file").distinct().count() == 1


def test_scan_json_tree_reads_only_json(spark):
    path, local = folder(spark, "tree")
    os.makedirs(os.path.join(local, "a", "b"))
    with open(os.path.join(local, "a", "b", "x.json"), "w") as fh:
        fh.write('{"song_id": "S1", "year": 2001}\n')
    with open(os.path.join(local, "a", "notes.txt"), "w") as fh:
        fh.write("not json\n")
    assert [r.song_id for r in files.scan_json_tree(spark, path).collect()] == ["S1"]


def test_stage_json_by_name_and_paths(spark):
    path, local = folder(spark, "stage")
    with open(os.path.join(local, "s.json"), "w") as fh:
        fh.write('{"title": "Song", "artist_name": "  ", "ts": 1704067207979}\n')
    plain = files.stage_json_by_name(spark, path, [("song_title", "string"), ("artist_name", "string")])
    aliased = files.stage_json_by_name(spark, path, [("song_title", "string")], {"song_title": "title"})
    assert plain.first().song_title is None and plain.first().artist_name is None
    assert aliased.first().song_title == "Song"
    staged = files.stage_json_by_paths(spark, path, [("$.title", "song_title", "string"),
                                                     ("$.ts", "start_time", "timestamp_ntz")])
    row = staged.first()
    assert row.song_title == "Song" and str(row.start_time) == "2024-01-01 00:00:07.979000"


def test_log_table_json_round_trip(spark, small_root):
    path, _ = folder(spark, "log-json")
    log = raw.activity_log(spark, small_root).drop("arrived_at", "src_file", "src_line")
    log.write.mode("overwrite").json(path + "/log_data")
    back = files.scan_json(spark, path + "/log_data", files.LOG_FILE_SCHEMA).drop("_corrupt_record", "src_file",
                                                                                  "seq")
    assert Counter(back.collect()) == Counter(log.select(*back.columns).collect())


def test_csv_exports_round_trip(spark, small_root):
    path, _ = folder(spark, "csv")
    csv = raw.activity_csv(spark, small_root).drop("src_file", "src_line")
    # the writer must keep leading and trailing blanks, as the exports do
    sinks.write_quoted_csv(csv, path + "/event_data")
    back = files.scan_csv_files(spark, path + "/event_data", len(csv.columns)).drop("src_file")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, csv.collect()))


def test_csv_keeps_marks_breaks_and_empty_text(spark):
    path, _ = folder(spark, "csv-marks")
    df = spark.createDataFrame([("\\N", 'a "b", c\nd\r\ne'), ("", " x "), (None, "NULL")], "a string, b string")
    back = sinks.read_quoted_csv(spark, sinks.write_quoted_csv(df, path + "/out"), "a string, b string")
    assert Counter(back.collect()) == Counter(df.collect())


def test_json_trees_keep_every_field(spark):
    path, local = folder(spark, "tree-fields")
    for name, line in (("a", '{"song_id": "S1", "year": 2001}'), ("b", '{"song_id": 7, "note": "x"}')):
        os.makedirs(os.path.join(local, name))
        with open(os.path.join(local, name, "x.json"), "w") as fh:
            fh.write(line + "\n")
    rows = files.scan_json_tree(spark, path).select("song_id", "year", "note").collect()
    assert sorted(map(tuple, rows)) == [("7", None, "x"), ("S1", "2001", None)]


def test_nested_paths_and_bad_lines(spark):
    path, local = folder(spark, "paths")
    with open(os.path.join(local, "x.json"), "w") as fh:
        fh.write('{"user": {"id": "7", "tags": ["a", "b"]}, "n": 1.50}\n{broken\n\n{"user": 3, "n": "NaN"}\n')
    staged = files.stage_json_by_paths(spark, path, [("$.user.id", "id", "int"), ("$.user.tags[1]", "tag", "string"),
                                                     ("$.n", "n", "double")])
    assert Counter(map(tuple, staged.collect())) == Counter([(7, "b", 1.5), (None, None, None), (None, None, None), (None, None, None)])


def test_history_of_both_feeds(spark):
    path, local = folder(spark, "history")
    for name in ("log", "songs", "csv"):
        os.makedirs(os.path.join(local, name))
    # made-up lines: the same play twice, another page, a track the catalog lacks, NaN and a line that is not JSON
    play = '{"page": "NextSong", "ts": 1709251200123, "userId": "12", "sessionId": 3, "artist": "A", "song": " S", "length": 1.5}'
    with open(os.path.join(local, "log", "a.json"), "w") as fh:
        fh.write("\n".join([play, play, play.replace("NextSong", "Home"), play.replace("1.5", '"NaN"'), "{"]))
    with open(os.path.join(local, "songs", "a.json"), "w") as fh:
        fh.write('{"song_id": "S2", "title": " S", "artist_name": "A", "duration": 1.5}\n'
                 '{"song_id": "S1", "title": " S", "artist_name": "A", "duration": 1.50}\n'
                 '{"song_id": "S0", "title": " S", "artist_name": "A", "duration": "NaN"}\n')
    fields = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method",
              "page", "registration", "sessionId", "song", "status", "ts", "userId"]
    row = dict.fromkeys(fields, "") | {"page": "NextSong", "artist": 'A "B", C\nD', "userId": "12.0", "ts": "1709251200123"}
    for number, header in enumerate((fields, [f.upper() for f in fields])):  # one file names its columns otherwise
        with open(os.path.join(local, "csv", f"{number}.csv"), "w") as fh:
            values = row | {"itemInSession": str(number)}
            fh.write(",".join(header) + "\n" + ",".join('"' + values[f].replace('"', '""') + '"' for f in fields) + "\n")
    found = unified_history(spark, f"{path}/log", f"{path}/songs", f"{path}/csv", f"{path}/staged")
    at = dt.datetime(2024, 3, 1, 0, 0, 0, 123000)
    assert Counter(map(tuple, found.collect())) == Counter([
        ("log", at, 12, 3, None, None, "A", " S", Decimal("1.50000"), "S1"), ("log", at, 12, 3, None, None, "A", " S", None, None),
        ("csv", at, 12, None, 0, None, 'A "B", C\nD', None, None, None),
        ("csv", at, 12, None, 1, None, 'A "B", C\nD', None, None, None)])


def test_named_json_fields_are_read_once(spark):
    path, local = folder(spark, "named-fields")
    os.makedirs(os.path.join(local, "a"))
    with open(os.path.join(local, "a", "x.json"), "w") as fh:
        # made-up lines: a nested value, a number as text, keys that are missing, null or written otherwise, and one that is not JSON
        fh.write('{"title": "", "n": 1.50, "more": {"a": [1]}}\n{"title": null, "n": "x", "Gone": 1}\n{}\n\n{broken\n')
    spark.sparkContext.setJobGroup("named-fields", "")
    staged = files.stage_json_by_name(spark, path, [("name", "string"), ("n", "double"), ("more", "string"), ("gone", "string")],
                                      {"name": "title"}, width=None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("named-fields")  # no pass to find the fields
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert Counter(map(tuple, staged.collect())) == Counter([("", 1.5, '{"a": [1]}', None)] + [(None,) * 4] * 3)


def test_plays_with_one_key_are_compared_in_full(spark):
    path = folder(spark, "play-keys")[0] + "/plays"
    key = ["5", "7", "3", "1"]
    made = [(*key, "S", "x"), (*key, "S", "x"), (*key, "S", "y"), (*key, "T", "x"), ("6", *key[1:], "S", "x"),
            (None,) * 6, (None,) * 6, (*[None] * 4, "S", None)]
    rest = [F.lit("NextSong").alias("page"), *[F.lit(None).cast("string").alias(c) for c in ("level", "artist", "length")]]
    spark.createDataFrame(made, "ts string, userId string, sessionId string, itemInSession string, song string, auth string") \
        .select("*", *rest).write.parquet(path)
    with sinks.setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        found = _plays("log", spark.read.parquet(path))
        plan = found._jdf.queryExecution().executedPlan().toString()
    assert sorted(str(r.song) for r in found.collect()) == ["None", "S", "S", "S", "S", "T"]
    assert plan.count("ReadSchema") > plan.count("auth:string") == 1  # only plays that share a key are read in full


def test_only_files_with_repeated_lines_are_compared(spark):
    rows = [(f, n, f"{f}{n}") for f in ("a", "b") for n in range(1, 200)]
    twice = [("c", n, f"c{n}") for n in (1, 64, 65, 128)] * 2
    unnumbered = [("d", None, "x")] * 2 + [(None, 1, "y")] * 2
    df = spark.createDataFrame(rows + twice + unnumbered, "src_file string, src_line int, text string")
    got = [tuple(r) for r in raw.distinct_lines(df).collect()]
    assert len(got) == len(set(got)) and set(got) == set(rows + twice + unnumbered)
    listed = raw.distinct_lines(df, list_files=True)
    assert sorted(map(repr, map(tuple, listed.collect()))) == sorted(map(repr, got))
    assert "bit_or" not in listed._jdf.queryExecution().toString()  # lines are not counted again for each read
    once = spark.range(0, 300, 1, 3).selectExpr("concat('f', id % 2) src_file", "cast(id as int) src_line")
    places = raw.distinct_lines(once).groupBy(F.spark_partition_id()).count()
    assert sorted(r["count"] for r in places.collect()) == [100, 100, 100]  # rows stay where they are
