"""Interval arithmetic on fixed replicates, worked out by hand from the definitions.

The input is x = [2, 3, 5, 7, 13] (n = 5, m = 6, s = sqrt(19)) with four
fixed replicates per kind, so both SD divisors, the linear quantile rule and
the swapped studentized quantiles are pinned exactly.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bootlane.operators.groups import clean_measure, sample_stats
from bootlane.operators.intervals import (
    bootstrap_endpoints,
    classic_endpoints,
    replicate_moments,
    summarize_replicates,
)

X = [2.0, 3.0, 5.0, 7.0, 13.0]
PURE_INDEXES = [[0, 0, 1, 3, 4], [1, 2, 2, 3, 3], [0, 2, 4, 4, 4], [0, 1, 1, 2, 3]]
POISSON_WEIGHTS = [[1, 0, 2, 1, 1], [0, 1, 1, 0, 2], [2, 1, 0, 3, 0], [1, 2, 1, 0, 0]]


def _stats(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(X)], "id long, x double")
    return sample_stats(clean_measure(df, "x", []), [])


def _sums(spark, weights):
    m = sum(X) / len(X)
    rows = []
    for b, w in enumerate(weights, start=1):
        d = [v - m for v in X]
        rows.append((b, sum(w), sum(wi * di for wi, di in zip(w, d)), sum(wi * di * di for wi, di in zip(w, d))))
    return spark.createDataFrame(rows, "b long, W long, S1 double, S2 double")


def _counts(indexes):
    out = []
    for idx in indexes:
        c = [0] * len(X)
        for i in idx:
            c[i] += 1
        out.append(c)
    return out


@pytest.mark.parametrize("kind, weights, means, sds", [
    ("pure", _counts(PURE_INDEXES), [5.4, 5.4, 9.2, 4.0], [4.722288, 1.673320, 5.310367, 2.0]),
    ("poisson", POISSON_WEIGHTS, [6.4, 8.5, 4.666667, 3.25], [3.666061, 4.555217, 2.357023, 1.089725]),
])
def test_replicate_means_and_sds(spark, kind, weights, means, sds):
    mom = replicate_moments(_sums(spark, weights), _stats(spark), [], kind).orderBy("b").collect()
    assert [round(r["m_b"], 6) for r in mom] == pytest.approx(means, abs=1e-6)
    assert [round(r["s_b"], 6) for r in mom] == pytest.approx(sds, abs=1e-6)


@pytest.mark.parametrize("kind, weights, expected", [
    ("pure", _counts(PURE_INDEXES), {"percentile": (4.105, 8.915), "student": (3.611886, 10.149204),
                                     "basic": (3.085, 7.895)}),
    ("poisson", POISSON_WEIGHTS, {"percentile": (3.35625, 8.3425), "student": (3.751493, 16.359932),
                                  "basic": (3.6575, 8.64375)}),
])
def test_bootstrap_endpoints(spark, kind, weights, expected):
    stats = _stats(spark)
    summary = summarize_replicates(replicate_moments(_sums(spark, weights), stats, [], kind), [])
    out = {r["method"]: (r["lo"], r["hi"])
           for r in bootstrap_endpoints(summary, stats, [], list(expected)).collect()}
    for method, (lo, hi) in expected.items():
        assert out[method][0] == pytest.approx(lo, abs=1e-6)
        assert out[method][1] == pytest.approx(hi, abs=1e-6)


def test_classic_endpoints(spark):
    out = {r["method"]: (r["lo"], r["hi"])
           for r in classic_endpoints(_stats(spark), [], ["z", "t", "1.96"], sigma=4.0).collect()}
    assert out["z"] == pytest.approx((2.493910, 9.506090), abs=1e-6)
    assert out["t"] == pytest.approx((0.587712, 11.412288), abs=1e-6)
    assert out["1.96"] == pytest.approx((2.179257, 9.820743), abs=1e-6)


def test_linear_quantile_over_one_to_thousand(spark):
    from bootlane.operators.intervals import linear_quantile
    df = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda v: v.cast("double")).alias("a"))
    row = df.select(linear_quantile(F.col("a"), F.size("a"), 0.025).alias("lo"),
                    linear_quantile(F.col("a"), F.size("a"), 0.975).alias("hi")).first()
    assert row["lo"] == pytest.approx(25.975)
    assert row["hi"] == pytest.approx(975.025)


def test_bca_acceleration_of_the_example():
    m = sum(X) / len(X)
    d2 = sum((v - m) ** 2 for v in X)
    d3 = sum((v - m) ** 3 for v in X)
    assert d3 / (6 * d2 ** 1.5) == pytest.approx(0.063391190, abs=1e-9)
    assert math.isclose(math.sqrt(d2 / 4), math.sqrt(19))


@pytest.mark.parametrize("block_rows, blocks", [(1000, 1), (40, 8), (1, None)])
def test_blocks_share_all_draws(spark, block_rows, blocks):
    """Every replicate's draws add up to n, and a block's share follows its size, however many blocks there are."""
    from bootlane.operators.resample import classic_setup

    rows = spark.range(300).selectExpr("id", "IF(id < 299, NULL, 1) AS g", "id AS v")
    blocked, totals, _ = classic_setup(rows, "v", ["id"], ["g"], 400, 3, block_rows)
    sizes = {(r.g, r._blk): r["count"] for r in blocked.groupBy("g", "_blk").count().collect()}
    got = totals.collect()
    assert len(got) == 400 * len(sizes) and (blocks is None or len(sizes) == blocks + 1)
    drawn, shares = {}, {}
    for r in got:
        drawn[r.g, r.b] = drawn.get((r.g, r.b), 0) + r._draws
        shares.setdefault((r.g, r._blk), []).append(r._draws)
    assert all(n == (299 if g is None else 1) for (g, _), n in drawn.items()) and len(drawn) == 800
    for block, counts in shares.items():
        n = 299 if block[0] is None else 1
        p = sizes[block] / n
        assert abs(sum(counts) / 400 - n * p) <= 5 * (n * p * (1 - p) / 400) ** 0.5
        variance = sum((c - n * p) ** 2 for c in counts) / 400
        assert p == 1 or abs(variance - n * p * (1 - p)) <= 0.6 * n * p * (1 - p)
