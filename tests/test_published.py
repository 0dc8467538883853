"""Versions of published tables."""

import os

import pytest

from factorlake.sources.sinks import publish_table, publish_version, read_table, table_versions


def test_readers_get_the_latest_whole_version(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    first = publish_version(spark.range(3), path).rpartition("=")[2]
    publish_table(spark.range(5), path)
    # the marks of a writer that was lost half-way: a later version without its end mark
    unfinished = publish_version(spark.range(7), path)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert len(table_versions(spark, path)) == 2
    assert read_table(spark, path).count() == 5 and read_table(spark, path, first).count() == 3
    assert read_table(spark, path).columns == ["id"]
