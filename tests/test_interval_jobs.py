"""Every interval job over whole small tables: its groups, sizes and estimates, and endpoints close to normal theory."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bootlane.plans import replicates, weighings

JOBS = {
    "ci_poisson_percentile": (weighings.ci_poisson_percentile, ["dataset_id"], 0.25),
    "ci_poisson_student": (weighings.ci_poisson_student, ["dataset_id"], 0.3),
    "ci_pure_percentile": (weighings.ci_pure_percentile, ["dataset_id"], 0.25),
    "ci_pure_student": (weighings.ci_pure_student, ["dataset_id"], 0.3),
    "ci_basic": (weighings.ci_basic, ["dataset_id"], 0.3),
    "ci_bca": (weighings.ci_bca, ["dataset_id"], 0.5),
    "ci_order_rule": (weighings.ci_order_rule, ["dataset_id"], 0.35),
    "ci_t": (weighings.ci_t, ["dataset_id"], 0.05),
    "ci_by_colony": (weighings.ci_by_colony, ["dataset_id", "colony"], 0.35),
    "ci_flat_fallback": (weighings.ci_flat_fallback, ["dataset_id", "colony"], 0.35),
    "ci_method_panel": (weighings.ci_method_panel, ["dataset_id"], 0.5),
    "ci_repeated_trials": (weighings.ci_repeated_trials, ["dataset_id"], 0.35),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def masses(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    return base, weighings.weighings(spark, base).select("dataset_id", "colony", "mass").toPandas()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_endpoints_of_weighing_jobs(spark, masses, name):
    base, rows = masses
    job, by, allowed = JOBS[name]
    stats = {k if isinstance(k, tuple) else (k,): g["mass"] for k, g in rows.groupby(by, dropna=False)}
    stats = {tuple(None if x != x else x for x in k): v for k, v in stats.items()}
    got = job(spark, base).collect()
    assert {tuple(r[c] for c in by) for r in got} == set(stats)
    checked = 0
    for r in got:
        x = stats[tuple(r[c] for c in by)]
        n, m, s = len(x), x.mean(), x.std()
        assert r.n == n and r.estimate == pytest.approx(m)
        if getattr(r, "method", "") == "z":  # its width comes from the catalog
            assert r.hi - m == pytest.approx(m - r.lo)
        elif n == 1:
            assert (r.lo, r.hi) == (None, None)
        elif x.min() == x.max():
            assert r.lo == pytest.approx(m) and r.hi == pytest.approx(m)
        elif n >= 100 and (x - m).abs().max() <= max(6, n ** 0.5 / 4) * s:
            h = 1.96 * s / n ** 0.5
            assert abs(r.lo - (m - h)) <= allowed * h and abs(r.hi - (m + h)) <= allowed * h, r
            checked += 1
    assert checked >= 10


def test_wider_levels_contain_narrower_ones(spark, small):
    found = {}
    for r in weighings.ci_level_sweep(spark, small).collect():
        found.setdefault(r.dataset_id, []).append((r.level, r.lo, r.hi))
    for rows in found.values():
        levels, lo, hi = zip(*sorted(rows))
        assert levels == (0.8, 0.9, 0.95, 0.99) and list(lo) == sorted(lo, reverse=True) and list(hi) == sorted(hi)


def test_replicates_and_what_is_made_from_them(spark, small):
    reps = replicates.replicate_statistics(spark, small).toPandas()
    sizes = weighings.weighings(spark, small).toPandas().groupby("dataset_id").size()
    own = reps.groupby("dataset_id")
    assert set(own.size()) == {1000} and np.allclose(own["size"].mean(), sizes, rtol=0.02)
    errors = replicates.bootstrap_standard_error(spark, small).toPandas().set_index("dataset_id").sort_index()
    assert np.allclose(errors["se_boot"], own["mean"].std(), rtol=1e-6)
    histogram = replicates.replicate_histogram(spark, small).toPandas().groupby("dataset_id")
    assert np.allclose(histogram["share"].sum(), 1) and (histogram["count"].sum() == 1000).all()
    bounds = replicates.replicate_quantile_bounds(spark, small).toPandas().groupby("dataset_id").first()
    assert np.allclose(bounds["lo"], own["mean"].quantile(0.025)) and np.allclose(bounds["hi"], own["mean"].quantile(0.975))
    shape = replicates.group_table_function(spark, small).toPandas().pivot(index="dataset_id", columns="statistic", values="value")
    assert np.allclose(shape["mean"], own["mean"].mean()) and np.allclose(shape["sd"], own["mean"].std())


def test_draws(spark, small):
    rows = weighings.weighings(spark, small)
    sizes = {r.dataset_id: r["count"] for r in rows.groupBy("dataset_id").count().collect()}
    drawn = replicates.resample_pure(spark, small).groupBy("dataset_id").agg(F.count("*").alias("rows"), F.sum("draws").alias("draws"))
    assert {r.dataset_id: (r.rows, r.draws) for r in drawn.collect()} == {s: (n, 100 * n) for s, n in sizes.items()}
    weights = {r.weight: r.share for r in replicates.resample_poisson(spark, small).collect()}
    assert sum(weights.values()) == pytest.approx(1)
    assert [weights[k] for k in range(4)] == pytest.approx([np.exp(-1) / f for f in (1, 1, 2, 6)], rel=0.02)
