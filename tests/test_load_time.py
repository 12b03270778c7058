"""Intervals by time of load: whole runs, refreshes and resumed streams against a plain selection of rows."""

from __future__ import annotations

import datetime
import random
import tempfile

import pytest

from bootlane.operators import bootstrap, vectors
from bootlane.operators.bootstrap import bootstrap_ci
from bootlane.plans import month_ends, streams
from bootlane.sources.masses import current_weighings, usable
from bootlane.sources.versioned import batches

DAY = datetime.timedelta(days=1)
START = datetime.datetime(2025, 1, 6, 10)


def loads(days, first_id=0, per_day=3):
    """Made-up weighings in order of load: new ones, corrections of earlier ones, copies, and unusable masses."""
    pick, rows = random.Random(8), []
    for day in range(max(days) + 1):
        for i in range(per_day):
            at = START + day * DAY + datetime.timedelta(minutes=i)
            old = pick.choice(rows) if rows and pick.random() < 0.3 else None
            mass = pick.choice([None, float("nan"), 4.0, 5.0, 4.5 + pick.random()])
            series = old[1] if old else 1 + pick.randrange(2)
            rows.append((old[0] if old else first_id + len(rows), series, "cat", "north", 7.5 if series == 2 else mass, START, at))
    return [r for r in rows if (r[6] - START).days in days]


def write(spark, folder, rows):
    spark.createDataFrame(rows, streams.WEIGHING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/cat_masses.parquet")


def plain(spark, rows, keep):
    """Intervals per series of the rows that ``keep`` picks, as a mapping to (n, estimate, lo, hi)."""
    kept = spark.createDataFrame([r for r in rows if keep(r[6])], streams.WEIGHING_SCHEMA)
    ci = bootstrap_ci(usable(current_weighings(kept)), "mass", ["obs_id"], ["dataset_id"])
    return {r.dataset_id: (r.n, r.estimate, r.lo, r.hi) for r in ci.collect()}


def same(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9), k


def by_key(df, time):
    rows = df.collect()
    found = {(r[time], r.dataset_id): (r.n, r.estimate, r.lo, r.hi) for r in rows}
    assert len(found) == len(rows)
    return found


def test_month_ends(spark):
    folder, state = tempfile.mkdtemp(prefix="bootlane-months-"), tempfile.mkdtemp(prefix="bootlane-state-")
    rows = loads(range(100))
    write(spark, folder, rows)
    whole = by_key(month_ends.ci_month_end(spark, folder, state), "month")
    assert {m.month for m, _ in whole} == {1, 2, 3, 4}
    for month in (1, 3, 4):
        end = datetime.datetime(2025, month + 1, 1)
        want = plain(spark, rows, lambda at: at < end)
        same({s: v for (m, s), v in whole.items() if m.month == month}, want)
    assert by_key(month_ends.ci_month_end(spark, folder, state), "month") == whole and batches(spark, state) == [1]

    # Loaded in three steps, the first two within months.
    folder, state = tempfile.mkdtemp(prefix="bootlane-months-"), tempfile.mkdtemp(prefix="bootlane-state-")
    seen = {}
    for first, last in ((0, 40), (40, 47), (47, 100)):
        write(spark, folder, [r for r in rows if first <= (r[6] - START).days < last])
        got = by_key(month_ends.ci_month_end(spark, folder, state), "month")
        finished = {k: v for k, v in seen.items() if k[0] < max(m for m, _ in seen)} if seen else {}
        assert finished.items() <= got.items()  # later loads change no earlier month
        seen = got
    same(seen, whole)


def test_windowed_stream(spark):
    folder, state = tempfile.mkdtemp(prefix="bootlane-windows-"), tempfile.mkdtemp(prefix="bootlane-state-")
    rows = loads(range(75))
    for first, last in ((0, 20), (20, 36), (36, 37), (37, 75)):  # stops within and between windows
        write(spark, folder, [r for r in rows if first <= (r[6] - START).days < last])
        got = by_key(streams.ci_stream_windowed(spark, folder, state), "window_start")
    again = by_key(streams.ci_stream_windowed(spark, folder, state), "window_start")
    whole = by_key(streams.ci_stream_windowed(spark, folder), "window_start")
    same(got, whole)
    same(again, whole)
    starts = sorted({w for w, _ in whole})
    assert starts == [START.date() + 7 * i * DAY for i in range(-3, 11)]
    for week in (-3, 0, 4, 10):
        begin = START.replace(hour=0) + 7 * week * DAY
        want = plain(spark, rows, lambda at: begin <= at < begin + 28 * DAY)
        same({s: v for (w, s), v in whole.items() if w == begin.date()}, want)


def test_windowed_stream_resamples_rows_once_for_all_their_windows(spark, monkeypatch):
    folder, resampled = tempfile.mkdtemp(prefix="bootlane-windows-"), []

    def counted(rows, *args, **how):
        resampled.append(rows.count())
        return vectors.poisson_totals(rows, *args, **how)

    monkeypatch.setattr(bootstrap, "poisson_totals", counted)
    monkeypatch.setattr(streams, "poisson_totals", counted, raising=False)
    rows = loads(range(75))
    write(spark, folder, rows)
    assert streams.ci_stream_windowed(spark, folder).count()
    assert 0 < sum(resampled) <= 2 * len(rows)  # once for the windows that are complete, once for those still open
