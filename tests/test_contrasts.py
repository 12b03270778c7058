"""Subgroup-minus-parent intervals against a brute-force computation from the explicit weights."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from compare import duck_rows, same_rows

from bootlane.operators.bootstrap import Replicates
from bootlane.operators.contrasts import subgroup_differences
from bootlane.operators.resample import poisson_weights, prepare
from bootlane.plans import oracles, weighings

B = 200
SEED = 11


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        g = rnd.choice([1, 1, 2])
        sub = rnd.choice(["a", "b", "c", None])
        rows.append((i, g, sub, rnd.gauss(4.0 + (0.5 if sub == "a" else 0.0), 1.0) + 1e6))
    rows += [(1000, 3, "solo", 2.0), (1001, 3, "other", 3.0), (1002, 3, "other", 5.0),
             (1003, 1, "a", None), (1004, 2, "b", float("nan"))]
    return spark.createDataFrame(rows, "id long, g int, sub string, x double")


def _brute_force(table, level):
    rows, _ = prepare(table, "x", ["id"], ["g", "sub"], SEED)
    w = poisson_weights(rows, B).select("g", "sub", "b", "_x", "weight").toPandas()
    w["sub"] = w["sub"].fillna("<null>")
    w["wx"] = w["weight"] * w["_x"]
    sub = w.groupby(["g", "sub", "b"]).agg(W=("weight", "sum"), SX=("wx", "sum")).reset_index()
    par = w.groupby(["g", "b"]).agg(PW=("weight", "sum"), PSX=("wx", "sum")).reset_index()
    j = sub.merge(par, on=["g", "b"])
    j = j[(j["W"] > 0) & (j["PW"] > 0)]
    j["d"] = j["SX"] / j["W"] - j["PSX"] / j["PW"]
    base = w[w["b"] == 1]
    out = {}
    for (g, s), grp in j.groupby(["g", "sub"]):
        sub_x = base[(base["g"] == g) & (base["sub"] == s)]["_x"]
        est = sub_x.mean() - base[base["g"] == g]["_x"].mean()
        a = 1.0 - level
        lo, hi = np.percentile(grp["d"].to_numpy(), [100 * a / 2, 100 * (1 - a / 2)])
        if len(sub_x) < 2:
            lo = hi = None
        out[(g, s)] = (len(sub_x), est, lo, hi, len(grp))
    return out


@pytest.mark.parametrize("level", [0.95, 0.8])
def test_matches_brute_force(spark, table, level):
    reps = Replicates(table, "x", ["id"], ["g", "sub"], "poisson", B, SEED)
    got = {(r["g"], r["sub"] if r["sub"] is not None else "<null>"): r
           for r in subgroup_differences(reps, ["g"], level).collect()}
    want = _brute_force(table, level)
    assert set(got) == set(want)
    for k, (n, est, lo, hi, valid) in want.items():
        r = got[k]
        assert r["n"] == n and r["valid_replicates"] == valid
        assert math.isclose(r["estimate"], est, rel_tol=1e-6, abs_tol=1e-6)
        if lo is None:
            assert r["lo"] is None and r["hi"] is None
        else:
            assert math.isclose(r["lo"], lo, rel_tol=1e-6, abs_tol=1e-6), (k, r, lo)
            assert math.isclose(r["hi"], hi, rel_tol=1e-6, abs_tol=1e-6), (k, r, hi)


def test_parent_sizes_and_shift(spark, table):
    reps = Replicates(table, "x", ["id"], ["g", "sub"], "poisson", B, SEED)
    out = subgroup_differences(reps, ["g"]).collect()
    assert {r["g"]: r["parent_n"] for r in out} == {1: sum(r["n"] for r in out if r["g"] == 1),
                                                  2: sum(r["n"] for r in out if r["g"] == 2), 3: 3}
    shifted = {(r["g"], r["sub"]): r["estimate"] for r in out}
    assert shifted[(1, "a")] > 0


def test_rejects_classic_replicates_and_bad_parent(spark, table):
    with pytest.raises(ValueError):
        subgroup_differences(Replicates(table, "x", ["id"], ["g", "sub"], "pure", 20, SEED), ["g"])
    with pytest.raises(ValueError):
        subgroup_differences(Replicates(table, "x", ["id"], ["g"], "poisson", 20, SEED), ["g"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_colony_job_sizes_and_estimates_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    cols, want = duck_rows(base, oracles.COLONY_MEAN_SHIFT_SQL)
    got = weighings.ci_colony_difference(spark, base).collect()
    same_rows(got, want, cols)
    assert all(r["lo"] is None or r["lo"] <= r["hi"] for r in got)
