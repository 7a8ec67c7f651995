"""Only tables that pass their checks, and whose parents do, are published."""

from __future__ import annotations

import os

import pytest

from encore.jobs import catalog, publishing
from encore.jobs.publishing import checked_star_publish, published_table
from encore.operators.quality import QualityCheckFailed
from encore.session import new_output_dir
from encore.sources import raw


def test_failed_tables_are_not_published(spark):
    root, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), new_output_dir(spark, "test-publish")
    rows = {r.table_name: r for r in checked_star_publish(spark, root, folder).collect()}
    assert set(rows) == {"songs", "artists", "users", "time", "songplays"}
    assert any(r.published for r in rows.values()) and not all(r.published for r in rows.values())
    for name, row in rows.items():
        assert row.candidate_rows > 0 and not (row.published and row.failed_checks)
        if row.published:
            assert published_table(spark, folder, name).count() == row.published_rows == row.candidate_rows
        else:
            assert row.published_rows == 0
            with pytest.raises(QualityCheckFailed):
                published_table(spark, folder, name)
    assert {r.table_name: r for r in checked_star_publish(spark, root, folder).collect()} == rows


def test_dimension_loads_publish_whole_versions(spark):
    folder = new_output_dir(spark, "dimensions")

    def load(mode, *rows):
        batch = spark.createDataFrame([(k, v, n) for k, v, n in rows], "id int, name string, _order int")
        publishing.load_published_dimension(spark, folder, "d", batch, mode, ["id"])
        return sorted((r.id, r.name) for r in publishing.published_table(spark, folder, "d").collect())

    for _ in range(2):
        assert load("replace", (1, "a", 1), (2, "b", 1)) == [(1, "a"), (2, "b")]
    for _ in range(2):
        assert load("merge", (2, "c", 2), (3, "d", 2)) == [(1, "a"), (2, "c"), (3, "d")]
    for _ in range(2):
        assert load("insert", (3, "e", 3), (4, "f", 3)) == [(1, "a"), (2, "c"), (3, "d"), (4, "f")]
    assert load("append", (4, "g", 4)) == [(1, "a"), (2, "c"), (3, "d"), (4, "f"), (4, "g")]
    assert load("append", (4, "g", 4))[-2:] == [(4, "g"), (4, "g")]


def test_catalog_versions_do_not_depend_on_loads(spark, small_root):
    once = catalog.catalog_version_history(spark, small_root, loads=1)
    assert sorted(once.collect(), key=str) == sorted(catalog.catalog_version_history(spark, small_root, loads=3).collect(), key=str)
    folder, records = new_output_dir(spark, "repeated"), raw.song_records(spark, small_root)
    catalog.load_catalog_versions(spark, folder, records)
    before = catalog.song_versions(spark, folder).count()
    catalog.load_catalog_versions(spark, folder, records)
    assert catalog.song_versions(spark, folder).count() == before == once.count()
    assert catalog.current_songs(spark, folder).count() == once.where("valid_to is null").count()
