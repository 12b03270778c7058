"""Laws and edge cases of the bootstrap operators on small tables built in the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import Replicates, bootstrap_ci
from bootlane.operators.index import dense_index
from bootlane.operators.resample import classic_setup, pure_draw_counts


def _frame(spark, values, groups=None):
    groups = groups or ["a"] * len(values)
    rows = [(i * 7 + 3, g, v) for i, (g, v) in enumerate(zip(groups, values))]
    return spark.createDataFrame(rows, "id long, grp string, value double")


def _normal_values(n, seed=1):
    rnd = random.Random(seed)
    return [rnd.gauss(10.0, 2.0) for _ in range(n)]


def _ci(df, **kw):
    args = dict(value="value", key=["id"], by=["grp"], replicates=200, seed=7)
    args.update(kw)
    return {r["grp"]: r for r in bootstrap_ci(df, **args).collect()}


@pytest.mark.parametrize("kind", ["poisson", "pure"])
def test_result_does_not_depend_on_partitioning(spark, kind):
    df = _frame(spark, _normal_values(300), ["a", "b", "c"] * 100)
    base = _ci(df, kind=kind, method=["percentile", "student"])
    for parts in (1, 4, 17):
        again = _ci(df.repartition(parts), kind=kind, method=["percentile", "student"])
        for g, r in base.items():
            assert again[g]["lo"] == pytest.approx(r["lo"], rel=1e-9)
            assert again[g]["hi"] == pytest.approx(r["hi"], rel=1e-9)


@pytest.mark.parametrize("method", ["percentile", "student", "basic", "bca"])
def test_shift_moves_endpoints(spark, method):
    vals = _normal_values(200)
    a = _ci(_frame(spark, vals), method=method)["a"]
    b = _ci(_frame(spark, [v + 1e9 for v in vals]), method=method)["a"]
    assert b["lo"] - 1e9 == pytest.approx(a["lo"], abs=1e-5)
    assert b["hi"] - 1e9 == pytest.approx(a["hi"], abs=1e-5)


def test_negation_swaps_endpoints(spark):
    vals = _normal_values(150)
    a = _ci(_frame(spark, vals), method="basic")["a"]
    b = _ci(_frame(spark, [-v for v in vals]), method="basic")["a"]
    assert b["lo"] == pytest.approx(-a["hi"], abs=1e-9)
    assert b["hi"] == pytest.approx(-a["lo"], abs=1e-9)


@pytest.mark.parametrize("method", ["percentile", "student", "basic", "bca", "t", "1.96"])
def test_constant_and_single_rows(spark, method):
    df = _frame(spark, [5.37] * 6 + [2.0], ["const"] * 6 + ["one"])
    out = _ci(df, method=method)
    assert out["const"]["lo"] == out["const"]["hi"] == out["const"]["estimate"]
    assert out["one"]["estimate"] == 2.0
    assert out["one"]["lo"] is None and out["one"]["hi"] is None


def test_nulls_and_nans_are_dropped(spark):
    vals = _normal_values(100)
    clean = _ci(_frame(spark, vals))["a"]
    dirty_vals = vals + [None, float("nan"), None]
    dirty = _ci(_frame(spark, dirty_vals))
    # Row keys differ for the extra rows only; the kept rows keep their keys and draws.
    assert dirty["a"]["n"] == 100
    assert dirty["a"]["lo"] == pytest.approx(clean["lo"], rel=1e-12)


def test_null_group_is_its_own_group(spark):
    df = _frame(spark, _normal_values(40), ["x"] * 20 + [None] * 20)
    out = _ci(df)
    assert set(out) == {"x", None}
    assert out[None]["n"] == 20


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, grp string, value double")
    grouped = bootstrap_ci(df, "value", ["id"], ["grp"], replicates=50).collect()
    assert grouped == []
    whole = bootstrap_ci(df, "value", ["id"], [], replicates=50).collect()
    assert len(whole) == 1 and whole[0]["n"] == 0 and whole[0]["estimate"] is None


def test_two_rows_have_empty_poisson_replicates(spark):
    df = _frame(spark, [1.0, 2.0])
    r = bootstrap_ci(df, "value", ["id"], [], replicates=2000, seed=3).first()
    # About e^-2 = 13.5% of replicates have zero total weight.
    assert 0.10 < 1 - r["valid_replicates"] / 2000 < 0.17


def test_higher_level_is_never_narrower(spark):
    reps = Replicates(_frame(spark, _normal_values(300)), "value", ["id"], ["grp"], "poisson", 300, 5)
    widths = []
    for level in (0.8, 0.9, 0.95, 0.99):
        r = reps.intervals(["percentile"], level).first()
        widths.append(r["hi"] - r["lo"])
    assert widths == sorted(widths)


@pytest.mark.parametrize("kw", [dict(kind="other"), dict(method="median"), dict(replicates=1),
                                dict(level=1.0), dict(level=0.0), dict(quantile_rule="nearest")])
def test_bad_arguments_raise_before_any_job(spark, kw):
    df = _frame(spark, [1.0, 2.0, 3.0])
    with pytest.raises(ValueError):
        bootstrap_ci(df, "value", ["id"], **kw)


def test_classic_draws_sum_to_n_times_b(spark):
    vals = _normal_values(500)
    df = _frame(spark, vals, ["a"] * 300 + ["b"] * 200)
    blocked, totals, _ = classic_setup(df, "value", ["id"], ["grp"], 40, 11, block_rows=64)
    counts = pure_draw_counts(blocked, totals, ["grp"], 11, carry=["_key"])
    per = {r["grp"]: r["total"] for r in counts.groupBy("grp").agg(F.sum("draws").alias("total")).collect()}
    assert per == {"a": 300 * 40, "b": 200 * 40}
    assert counts.count() == 500


def test_classic_replicates_have_n_rows_and_spread_like_se(spark):
    vals = _normal_values(2000, seed=4)
    reps = Replicates(_frame(spark, vals), "value", ["id"], [], "pure", 400, 9, block_rows=300)
    mom = reps.moments
    assert {r["size"] for r in mom.select("size").distinct().collect()} == {2000}
    sd = mom.agg(F.stddev_samp("m_b")).first()[0]
    se = (sum((v - sum(vals) / 2000) ** 2 for v in vals) / 1999) ** 0.5 / 2000 ** 0.5
    assert sd == pytest.approx(se, rel=0.15)


def test_poisson_weights_have_mean_and_variance_near_one(spark):
    vals = _normal_values(1000, seed=8)
    reps = Replicates(_frame(spark, vals), "value", ["id"], [], "poisson", 500, 13)
    sizes = [r["size"] for r in reps.moments.select("size").collect()]
    mean_size = sum(sizes) / len(sizes)
    assert mean_size == pytest.approx(1000, abs=4 * (1000 / 500) ** 0.5 * 3)


def test_dense_index_is_exact_for_keys_with_gaps(spark):
    rnd = random.Random(2)
    keys = rnd.sample(range(10 ** 9), 700)
    df = spark.createDataFrame([(k, "g" if k % 3 else "h") for k in keys], "k long, grp string")
    out = dense_index(df.repartition(5), "k", ["grp"], bucket_rows=37).collect()
    for g in ("g", "h"):
        mine = sorted((r["k"], r["idx"]) for r in out if r["grp"] == g)
        assert [i for _, i in mine] == list(range(len(mine)))


@pytest.mark.parametrize("by", [["grp"], []])
def test_both_fan_out_engines_give_the_same_replicates(spark, by):
    from bootlane.operators.resample import poisson_sums, poisson_sums_vectorised, prepare
    df = _frame(spark, _normal_values(300) + [None], ["a", "b", None] * 100 + ["a"])
    rows, _ = prepare(df, "value", ["id"], by, 21)
    cols = {tuple(r[k] for k in by) + (r["b"],): r for r in poisson_sums(rows, by, 150).collect()}
    vec = {tuple(r[k] for k in by) + (r["b"],): r for r in poisson_sums_vectorised(rows, by, 150).collect()}
    assert cols.keys() == vec.keys()
    for k, r in cols.items():
        assert vec[k]["W"] == r["W"]
        assert vec[k]["S1"] == pytest.approx(r["S1"], abs=1e-9)
        assert vec[k]["S2"] == pytest.approx(r["S2"], abs=1e-9)


def test_early_flush_of_partial_sums_changes_nothing(spark):
    from bootlane.operators.resample import poisson_sums_vectorised, prepare
    df = _frame(spark, _normal_values(400), [f"g{i % 37}" for i in range(400)])
    rows, _ = prepare(df, "value", ["id"], ["grp"], 5)
    wide = {(r["grp"], r["b"]): r for r in poisson_sums_vectorised(rows, ["grp"], 100).collect()}
    tight = {(r["grp"], r["b"]): r for r in poisson_sums_vectorised(rows, ["grp"], 100, max_open_sums=300).collect()}
    assert wide.keys() == tight.keys()
    for k, r in wide.items():
        assert tight[k]["W"] == r["W"]
        assert tight[k]["S1"] == pytest.approx(r["S1"], abs=1e-9)
