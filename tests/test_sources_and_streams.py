"""Upload parsing on made-up lines, versioned merges, exports and streaming restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bootlane.plans import profiles, replicates, streams
from bootlane.sources.uploads import lenient_parse, quarantine_all, strict_parse
from bootlane.sources.versioned import merge_latest, read_latest

T0 = datetime.datetime(2025, 3, 1, 8, 0, 0)
T1 = datetime.datetime(2025, 3, 2, 8, 0, 0)

# Made-up upload lines for the test: one file per header variant, with odd data lines.
FILES = {
    "incoming/cats_1/a.csv": ["id,mass", "1,4.5", "2,3.9\r", '3,"4.1"', "4,4,2", "5,NA", "", "6,", "x7,4.0",
                              "8,4.0,extra", "1,4.7", "-9,+1.5e0", "10, 4.2", "11,5."],
    "incoming/cats_1/b.csv": ["\ufeffid,mass", "20,4.0", "21,abc"],
    "incoming/cats_2/c.csv": ["ID , Mass", "30,5.0"],
    "incoming/cats_2/d.csv": ["identifier,mass", "40,5.0", "41,5.1"],
    "incoming/cats_9/e.csv": ["id,mass", "50,6.0"],
}


@pytest.fixture()
def uploads(spark):
    rows = []
    for f, lines in FILES.items():
        for i, line in enumerate(lines, start=1):
            rows.append((f, i, line, T0))
    # A later copy of a file with other content: only the earliest copy counts.
    rows += [("incoming/cats_1/a.csv", 1, "id,mass", T1), ("incoming/cats_1/a.csv", 2, "1,99.0", T1)]
    return spark.createDataFrame(rows, "file string, line_no long, line string, received_at timestamp_ntz")


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame([(1, "cats_1"), (2, "cats_2")], "dataset_id int, table_name string")


def test_strict_parse_and_quarantine(spark, uploads, catalog):
    good, bad = strict_parse(uploads, catalog)
    got = {(r["file"], r["line_no"]): (r["dataset_id"], r["id"], r["mass"]) for r in good.collect()}
    assert got == {
        ("incoming/cats_1/a.csv", 2): (1, 1, 4.5),
        ("incoming/cats_1/a.csv", 3): (1, 2, 3.9),
        ("incoming/cats_1/a.csv", 11): (1, 1, 4.7),
        ("incoming/cats_1/a.csv", 12): (1, -9, 1.5),
        ("incoming/cats_1/a.csv", 14): (1, 11, 5.0),
        ("incoming/cats_1/b.csv", 2): (1, 20, 4.0),
        ("incoming/cats_2/c.csv", 2): (2, 30, 5.0),
    }
    reasons = {(r["file"], r["line_no"]): r["reason"] for r in quarantine_all(uploads).collect()}
    a = "incoming/cats_1/a.csv"
    assert reasons[(a, 4)] == "bad_mass"
    assert reasons[(a, 5)] == "field_count"
    assert reasons[(a, 6)] == "bad_mass"
    assert reasons[(a, 7)] == "empty_line"
    assert reasons[(a, 8)] == "bad_mass"
    assert reasons[(a, 9)] == "bad_id"
    assert reasons[(a, 10)] == "field_count"
    assert reasons[(a, 13)] == "bad_mass"
    assert reasons[("incoming/cats_1/b.csv", 3)] == "bad_mass"
    assert {k: v for k, v in reasons.items() if k[0].endswith("d.csv")} == {
        ("incoming/cats_2/d.csv", 1): "bad_header", ("incoming/cats_2/d.csv", 2): "bad_header",
        ("incoming/cats_2/d.csv", 3): "bad_header"}
    # Over files of known series, good rows, quarantined lines and valid headers
    # account for every line of the kept copies exactly once.
    known = [f for f in FILES if not f.endswith("e.csv")]
    kept_lines = sum(len(FILES[f]) for f in known)
    valid_headers = 3
    quarantined = sum(1 for k in reasons if k[0] in known)
    assert len(got) + quarantined + valid_headers == kept_lines


def test_lenient_parse_keeps_integer_ids(spark, uploads, catalog):
    got = {(r["file"], r["line_no"]): (r["id"], r["mass"]) for r in lenient_parse(uploads, catalog).collect()}
    a = "incoming/cats_1/a.csv"
    assert got[(a, 4)] == (3, 4.1)
    assert got[(a, 6)] == (5, None)
    assert got[(a, 8)] == (6, None)
    assert got[(a, 13)] == (10, 4.2)
    assert (a, 5) not in got and (a, 9) not in got and (a, 10) not in got
    assert ("incoming/cats_2/d.csv", 2) in got


def test_merge_keeps_latest_and_is_idempotent(spark):
    target = tempfile.mkdtemp(prefix="bootlane-merge-") + "/t"
    first = spark.createDataFrame([(1, 1.0, T0), (2, 2.0, T0)], "k long, v double, at timestamp_ntz")
    newer = spark.createDataFrame([(1, 1.5, T1), (2, 9.0, datetime.datetime(2024, 1, 1))],
                                  "k long, v double, at timestamp_ntz")
    merge_latest(spark, target, first, ["k"], ["at"])
    merge_latest(spark, target, newer, ["k"], ["at"])
    once = sorted(tuple(r) for r in read_latest(spark, target).collect())
    merge_latest(spark, target, newer, ["k"], ["at"])
    twice = sorted(tuple(r) for r in read_latest(spark, target).collect())
    assert once == twice == [(1, 1.5, T1), (2, 2.0, T0)]


def _rows(df):
    """Rows as sortable tuples, with NaN made comparable."""
    def fix(v):
        return "nan" if isinstance(v, float) and v != v else v
    return sorted((tuple(fix(v) for v in r) for r in df.collect()), key=repr)


def test_stream_upsert_equals_batch_current(spark, small):
    streamed = streams.masses_stream_upsert(spark, small)
    batch = profiles.masses_current(spark, small)
    assert _rows(streamed) == _rows(batch)


def test_daily_stream_counts_each_weighing_once(spark, small):
    daily = streams.ci_stream_daily(spark, small)
    rows = daily.collect()
    assert len(rows) == len({(r["dataset_id"], r["day"]) for r in rows})
    total = sum(r["n"] for r in rows)
    cur = profiles.masses_current(spark, small)
    assert 0 < total <= cur.count()


def test_export_round_trip(spark, small):
    back = profiles.masses_export_csv(spark, small)
    src = replicates.weighings(spark, small).select("dataset_id", F.col("obs_id").alias("id"), "mass")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_resample_table_rows_come_from_the_series(spark, small):
    out = replicates.resample_table(spark, small)
    rows = out.collect()
    cur = profiles.masses_current(spark, small).filter(F.col("dataset_id") == 1)
    source = {r["obs_id"]: tuple(r) for r in cur.collect()}
    assert len(rows) == len(source)
    assert sorted(r["draw"] for r in rows) == list(range(1, len(rows) + 1))
    for r in rows:
        assert tuple(r)[1:] == source[r["obs_id"]]


def test_csv_loaders(spark):
    from bootlane.sources.csv import load_csv_inferred, load_csv_typed
    folder = tempfile.mkdtemp(prefix="bootlane-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,mass\n1,4.5\n2,3.25\n")
    typed = load_csv_typed(spark, folder, "id BIGINT, mass DOUBLE", required=["id", "mass"])
    assert sorted(map(tuple, typed.collect())) == [(1, 4.5), (2, 3.25)]
    inferred = load_csv_inferred(spark, folder)
    assert dict(inferred.dtypes) == {"id": "int", "mass": "double"}
    bad = tempfile.mkdtemp(prefix="bootlane-csv-")
    with open(os.path.join(bad, "b.csv"), "w") as fh:
        fh.write("id,mass\n1,\n")
    with pytest.raises(Exception):
        load_csv_typed(spark, bad, "id BIGINT, mass DOUBLE", required=["mass"]).collect()
