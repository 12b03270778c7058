"""Repaired masses, subtotals and rankings, on made-up weighings and against plain computations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import bootstrap_ci
from bootlane.plans import reports
from bootlane.plans.weighings import weighings
from test_comparisons import weighed, weights


@pytest.mark.parametrize("scale", [1.0, 0.01, 250.0])
def test_entry_errors_are_repaired(spark, scale):
    masses = [4.0, 5.0, -4.5, 4200.0, -5100.0, 0.0, float("inf"), float("-inf"), 6.0, 150.0, 158.2]
    rows = weighed(spark, [(1, "a", "x", m * scale, 0) for m in masses] + [(2, "a", "x", 0.0, 0), (3, "a", "x", -7.0, 0)])
    good, unusable = reports.repair(rows)
    got = [(r.mass / scale, r.entered / scale, r.wrong_sign, r.in_grams) for r in good.where("dataset_id = 1").orderBy("obs_id").collect()]
    # The typical size is 5.55 (of 8 usable ones: 4, 4.5, 5, 6, 150, ... in order), its limit 5.1 * sqrt(1000).
    sizes = sorted(abs(m) for m in masses if m and np.isfinite(m))
    limit = np.median(sizes) * 1000 ** 0.5
    want = [(abs(m) / (1000 if abs(m) > limit else 1), m, m < 0, abs(m) > limit) for m in masses if m and np.isfinite(m)]
    assert [pytest.approx(w) for w in want] == got
    assert sorted(r.dataset_id for r in unusable.collect()) == [1, 1, 1, 2]


def test_repaired_report(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = {r.dataset_id: r for r in reports.ci_repaired(spark, base).collect()}
    plain = weighings(spark, base).toPandas()
    assert set(rows) == set(plain["dataset_id"])
    for series, own in plain.groupby("dataset_id"):
        m = own["mass"][(own["mass"] != 0) & np.isfinite(own["mass"])]
        size = m.abs()
        grams = size > size.median() * 1000 ** 0.5
        r = rows[series]
        assert (r.n, r.dropped, r.signs, r.grams) == (len(m), len(own) - len(m), (m < 0).sum(), grams.sum())
        assert (r.raw_mean, r.estimate) == (pytest.approx(m.mean()), pytest.approx((size / np.where(grams, 1000, 1)).mean()))
        assert r.lo <= r.estimate + 1e-9 and r.estimate - 1e-9 <= r.hi


def test_subtotals_fit_together(spark, small):
    rows = weighings(spark, small).withColumn("year", F.year("measured_at"))
    got = reports.ci_rollup(spark, small).collect()
    total = rows.count()
    by_level = {}
    for r in got:
        by_level.setdefault(r.level, []).append(r)
    assert set(by_level) == {"all", "dataset_id", "colony", "year", "dataset_id+colony", "dataset_id+year", "colony+year", "dataset_id+colony+year"}
    assert all(sum(r.n for r in part) == total for part in by_level.values())
    for level, keys in (("all", []), ("year", ["year"]), ("dataset_id+colony", ["dataset_id", "colony"])):
        want = {tuple(r[k] for k in keys): r for r in bootstrap_ci(rows, "mass", ["obs_id"], keys).collect()}
        assert len(want) == len(by_level[level])
        for r in by_level[level]:
            w = want[tuple(r[k] for k in keys)]
            assert (r.n, r.estimate, r.lo, r.hi) == pytest.approx((w.n, w.estimate, w.lo, w.hi))


def test_ranks_follow_replicates(spark):
    made = [(1, c, "x", m, 0) for c, masses in
            {"a": [5.0, 6.0, 4.0], "b": [5.0, 5.0, 5.0], None: [4.8, 5.6], "c": [9.0], "d": [1.0, 1.1]}.items() for m in masses]
    got = {r.colony: r for r in reports.rank_groups(weighed(spark, made), ["dataset_id"], "colony").collect()}
    w = weights([str(i) for i in range(len(made))], 1000)
    means = {}
    for colony in got:
        own = [i for i, r in enumerate(made) if r[1] == colony]
        with np.errstate(invalid="ignore"):
            means[colony] = np.array([made[i][3] for i in own]) @ w[own] / w[own].sum(0)
    for colony, r in got.items():
        ranks = np.where(np.isnan(means[colony]), np.nan, 1 + sum(other > means[colony] + 1e-9 for other in means.values()))
        assert r["rank"] == ranks[0]
        drawn = np.sort(ranks[1:][~np.isnan(ranks[1:])])
        if r.n == 1:
            assert (r.rank_lo, r.rank_hi, r.p_top) == (None, None, None)
        else:
            assert r.p_top == pytest.approx((drawn == 1).mean())
            assert (r.rank_lo, r.rank_hi) == tuple(drawn[int(np.ceil(p * len(drawn) - 1e-9)) - 1] for p in (0.025, 0.975))
    assert (got["a"]["rank"], got["b"]["rank"]) == (3, 3)
