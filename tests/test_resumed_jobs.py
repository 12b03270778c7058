"""Jobs that stop and go on: nothing is lost and nothing counts twice."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import Replicates
from bootlane.operators.intervals import classic_endpoints
from bootlane.plans import streams
from bootlane.sources.masses import current_weighings
from bootlane.sources.uploads import strict_parse
from bootlane.streaming.state import complete_attempts


def _write_days(spark, folder, first_id, days, rows):
    """Append made-up weighings: ``rows`` of series 1 on each day of March, loaded at its end."""
    made = [(first_id + 100 * d + i, 1, "cat", "north", 4.0 + i / 10, datetime.datetime(2025, 3, d, 12),
             datetime.datetime(2025, 3, d, 23)) for d in days for i in range(rows)]
    spark.createDataFrame(made, streams.WEIGHING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/cat_masses.parquet")


def _days(df):
    return {(r["day"].day, r["n"], round(r["estimate"], 9), r["lo"], r["hi"]) for r in df.collect()}


def test_daily_stream_resumes_with_new_rows(spark):
    folder, state = tempfile.mkdtemp(prefix="bootlane-days-"), tempfile.mkdtemp(prefix="bootlane-state-")
    _write_days(spark, folder, 0, [1, 2, 3], 5)
    assert {d[:2] for d in _days(streams.ci_stream_daily(spark, folder, state))} == {(1, 5), (2, 5), (3, 5)}
    _write_days(spark, folder, 50, [3], 5)
    _write_days(spark, folder, 0, [4, 5, 6, 12], 5)
    resumed = _days(streams.ci_stream_daily(spark, folder, state))
    assert {d[:2] for d in resumed} == {(1, 5), (2, 5), (3, 10), (4, 5), (5, 5), (6, 5), (12, 5)}
    assert resumed == _days(streams.ci_stream_daily(spark, folder, tempfile.mkdtemp(prefix="bootlane-state-")))
    assert resumed == _days(streams.ci_stream_daily(spark, folder, state))


def test_constant_group_has_one_estimate_in_all_methods(spark):
    df = spark.range(30).select("id", F.lit(1).alias("g"), F.lit(5.37).alias("x"))
    reps = Replicates(df, "x", ["id"], ["g"], "poisson", 50, 1)
    classic = classic_endpoints(reps.stats, ["g"], ["t", "1.96"], 0.95)
    boot = reps.intervals(["percentile"], 0.95)
    assert {r["estimate"] for r in classic.collect()} | {r["estimate"] for r in boot.collect()} == {5.37}


@pytest.mark.parametrize("end, good", [("", 1), ("\r", 1), ("\r\r", 0), ("\n", 0)])
def test_one_trailing_return_is_dropped(spark, end, good):
    at = datetime.datetime(2025, 1, 1)
    lines = [("incoming/cats_1/a.csv", 1, "id,mass", at), ("incoming/cats_1/a.csv", 2, "7,4.5" + end, at)]
    uploads = spark.createDataFrame(lines, "file string, line_no long, line string, received_at timestamp_ntz")
    catalog = spark.createDataFrame([(1, "cats_1")], "dataset_id int, table_name string")
    assert strict_parse(uploads, catalog)[0].count() == good


@pytest.mark.parametrize("job", [streams.ci_stream_daily, streams.ci_stream_windowed])
def test_stream_takes_small_files_together(spark, job):
    """Many small files are no reason for many batches, each of which reads what is stored."""
    folder, state = tempfile.mkdtemp(prefix="bootlane-days-"), tempfile.mkdtemp(prefix="bootlane-state-")
    for day in range(1, 7):
        _write_days(spark, folder, 0, [day], 5)
    job(spark, folder, state)
    assert len(complete_attempts(spark, f"{state}/rows")) == 1


def test_upsert_writes_in_proportion_to_what_it_reads(spark, monkeypatch):
    """With one file per batch, the table isn't written anew each time, and later versions still win."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    folder, state = tempfile.mkdtemp(prefix="bootlane-days-"), tempfile.mkdtemp(prefix="bootlane-state-")
    for day in range(1, 13):
        _write_days(spark, folder, 0, [day], 5)
        if day == 4:
            streams.masses_stream_upsert(spark, folder, state)
    changed = [(105, 1, "cat", "south", 9.0, datetime.datetime(2025, 3, 1, 12), datetime.datetime(2025, 4, 1)),
               (100, 1, "cat", "south", 9.0, datetime.datetime(2025, 3, 1, 12), datetime.datetime(2025, 4, 1)),
               (101, 1, "cat", "south", 9.0, datetime.datetime(2025, 3, 1, 12), datetime.datetime(2025, 1, 1))]
    spark.createDataFrame(changed, streams.WEIGHING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/cat_masses.parquet")
    found = streams.masses_stream_upsert(spark, folder, state)
    assert sorted(found.collect()) == sorted(current_weighings(spark.read.parquet(f"{folder}/cat_masses.parquet")).collect())
    written = spark.read.option("recursiveFileLookup", True).schema(streams.WEIGHING_SCHEMA).parquet(f"{state}/current", f"{state}/changes")
    assert len(complete_attempts(spark, f"{state}/changes")) == 13
    assert written.count() <= 3 * 63
