"""The resumable check of trials: what it keeps, draws and stores."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import Replicates
from bootlane.plans import checks
from bootlane.plans.weighings import weighings
from bootlane.sources.tables import read_table
from bootlane.sources.versioned import append_results, batches, read_results
from compare import duck_rows

KEPT_SQL = """SELECT dataset_id, kind, type, trial, measure_avg, measure_lo, measure_hi
FROM trial_runs JOIN cat_datasets USING (dataset_id)
WHERE num_cats_order = 2 AND tool = 'postgres' AND replicates = 1000 AND measure_avg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_id, kind, type, trial ORDER BY finished_at DESC, run_id DESC) = 1"""


def test_resume(spark, small):
    """A stopped check keeps what it stored, adds the rest, and then has nothing left to do."""
    folder = tempfile.mkdtemp(prefix="bootlane-trials-") + "/results"
    grid = checks.trial_grid(read_table(spark, small, "cat_datasets"))
    # Made-up results, as if an earlier check had been stopped after them.
    early = grid.where("trial > 90 AND kind = 'pure'").select(
        *checks.TRIAL, F.lit(-1.0).alias("avg"), F.lit(-2.0).alias("lo"), F.lit(0.0).alias("hi"))
    append_results(spark, folder, early)
    rows = checks.check_trials_resume(spark, small, folder).collect()
    result = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert len(rows) == len(result) == grid.count() == 4 * 400
    kept = {tuple(r[:4]): ("kept", *r[4:]) for r in duck_rows(small, KEPT_SQL)[1]}
    assert {k: v for k, v in result.items() if v[0] == "kept"} == kept
    assert all(result[tuple(r)[:4]] == ("new", -1.0, -2.0, 0.0) for r in early.collect() if tuple(r)[:4] not in kept)

    stats = {r.dataset_id: r for r in weighings(spark, small).groupBy("dataset_id").agg(
        F.count("*").alias("n"), F.avg("mass").alias("m"), F.stddev("mass").alias("s")).collect()}
    fresh = {k: v for k, v in result.items() if v[0] == "new" and v[1] != -1}
    for (series, *_), (_, avg, lo, hi) in fresh.items():
        r = stats[series]
        h = 1.96 * r.s / r.n ** 0.5
        assert avg == pytest.approx(r.m) and abs(lo - (avg - h)) <= 0.35 * h + 1e-9 and abs(hi - (avg + h)) <= 0.35 * h + 1e-9
    # Each trial has its own draws; pivots, unlike means of rounded masses, hardly ever agree by chance.
    varied = [v for k, v in fresh.items() if stats[k[0]].s > 1e-9 and k[2] == "student"]
    assert len(set(varied)) == len(varied) > 500

    assert batches(spark, folder) == [1, 2, 3] and read_results(spark, folder, before_batch=2).count() == early.count()
    again = checks.check_trials_resume(spark, small, folder).collect()
    assert sorted(again) == sorted(rows) and batches(spark, folder) == [1, 2, 3]


def test_single_trials_follow_the_interval_jobs(spark, small):
    """The first Poisson percentile trial uses replicates 1 to 1000, as one interval does; unknown series have no measures."""
    rows = weighings(spark, small)
    missing = spark.createDataFrame([(6, "poisson", "percent", 1), (999, "poisson", "percent", 1)], "dataset_id int, kind string, type string, trial int")
    got = {r.dataset_id: tuple(r)[4:] for r in checks.run_trials(rows, missing, "poisson", 0).collect()}
    want = Replicates(rows.where("dataset_id = 6"), "mass", ["obs_id"], ["dataset_id"]).intervals(["percentile"]).first()
    assert got == {6: pytest.approx((want.estimate, want.lo, want.hi)), 999: (None, None, None)}
