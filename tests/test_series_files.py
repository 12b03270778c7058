"""Files of series that are written by several tasks."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from bootlane.plans.profiles import export_series_csv, read_series_csv
from bootlane.sources import catalog


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Tasks write about 100 rows of a series, and small ones are not merged."""
    monkeypatch.setattr(catalog, "TASK_ROWS", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_many_tasks_write_a_large_series(spark, small_tasks, tmp_path):
    rows = spark.range(2050).select(
        F.when(F.col("id") < 2000, 1).otherwise(2).alias("dataset_id"), F.col("id").alias("obs_id"), F.lit(2.5).alias("mass")
    )
    names = spark.createDataFrame([(1, "large"), (2, "small")], "dataset_id int, file string")
    export_series_csv(rows, names, str(tmp_path / "csv"))
    tables = rows.join(names, "dataset_id").select(F.col("file").alias("table_name"), F.col("obs_id").alias("id"), "mass")
    catalog.load_series_tables(spark, tables, str(tmp_path / "tables"), "series_files")
    try:
        assert spark.table("series_files.large").count() == 2000 and spark.table("series_files.small").count() == 50
    finally:
        catalog.drop_namespace(spark, "series_files")
    for folder, prefix in (("csv", ""), ("tables", "table_name=")):
        files = lambda name: len(list((tmp_path / folder / f"{prefix}{name}").glob("part-*")))
        assert files("large") > 3 and files("small") == 1
    assert spark.read.option("header", True).csv(str(tmp_path / "csv" / "*")).select("id").distinct().count() == 2050


def test_export_folders_bear_file_names(spark, tmp_path):
    rows = spark.createDataFrame([(1, 7, 4.5), (2, 8, 5.5)], "dataset_id int, obs_id long, mass double")
    names = spark.createDataFrame([(1, "cats_1.csv"), (2, "old cats 2.csv")], "dataset_id int, file string")
    for kept in (rows, rows.where("dataset_id = 2")):  # the second export replaces the first
        export_series_csv(kept, names, str(tmp_path / "csv"))
        assert sorted(map(tuple, read_series_csv(spark, str(tmp_path / "csv"), names).collect())) == sorted(map(tuple, kept.collect()))
    assert [f.name for f in (tmp_path / "csv").iterdir() if f.is_dir()] == ["old cats 2.csv"]


def test_long_paths_hardly_slow_an_export_down(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit(1).alias("dataset_id"), F.col("id").alias("obs_id"), F.lit(2.5).alias("mass"))
    names = spark.createDataFrame([(1, "cats_1.csv")], "dataset_id int, file string")
    took = []
    for folder in (tmp_path / "a", tmp_path.joinpath(*["long" * 50] * 8)):
        export_series_csv(rows, names, str(folder))
        start = time.monotonic()
        assert read_series_csv(spark, str(folder), names).agg(F.count("*"), F.min("dataset_id")).first() == (20_000, 1)
        took.append(time.monotonic() - start)
    assert took[1] < took[0] + 3
