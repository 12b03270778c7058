"""Per-series tables: loading, replacing and dropping them with their data."""

from __future__ import annotations

import glob
import os

import pytest

from bootlane import session
from bootlane.plans import uploads
from bootlane.sources.catalog import SeriesNamespace


def rows(spark, *values):
    return spark.createDataFrame(values, "table_name string, id long, mass double")


def test_drop_removes_tables_and_data(spark):
    own, other = SeriesNamespace(spark), SeriesNamespace(spark)
    other.load(rows(spark, ("kept", 1, 4.0)))
    for _ in range(2):  # loading works again after a drop
        own.load(rows(spark, ("a", 1, 4.0), ("a", 2, 5.0), ("b", 3, 6.0)))
        own.load(rows(spark, ("b", 4, 7.0)))  # replaces b, leaves a
        assert own.tables() == ["a", "b"]
        assert [tuple(r) for r in spark.table(f"{own.name}.b").collect()] == [(4, 7.0)]
        folders = list(own._folders)
        assert len(folders) == 2 and all(glob.glob(f"{f}/*") for f in folders)
        own.drop()
        assert not spark.catalog.databaseExists(own.name) and own.tables() == []
        assert not any(glob.glob(f) for f in folders)
        own.drop()
    assert [tuple(r) for r in spark.table(f"{other.name}.kept").collect()] == [(1, 4.0)]
    other.drop()


def test_only_own_work_folders_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        session.remove_work_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_jobs_clean_up(spark, data_root):
    small = os.path.join(data_root, "sf0.01")
    before = {d.name for d in spark.catalog.listDatabases()}
    loaded = {r.table_name: r.rows for r in uploads.series_table_load(spark, small).collect()}
    removed = {r.table_name: r.rows for r in uploads.namespace_drop(spark, small).collect()}
    assert loaded == removed and len(removed) > 5
    assert {d.name for d in spark.catalog.listDatabases()} == before
    kept = SeriesNamespace(spark)
    uploads.series_table_load(spark, small, kept)
    assert {t: spark.table(f"{kept.name}.{t}").count() for t in kept.tables()} == loaded
    kept.drop()
