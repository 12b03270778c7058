"""Exact quantiles by rank against Spark's single-buffer ``percentile``."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from bootlane.plans.replicates import bootstrap_statistic, ci_custom_statistic, median_statistic

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.975, 1.0]


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        g = rnd.choice(["a", "a", "a", "b", "c", None])
        v = rnd.choice([round(rnd.gauss(4.5, 1.0), 3), 5.0, 5.0, float(rnd.randint(1, 4)), rnd.lognormvariate(1, 2)])
        rows.append((i, g, v, rnd.randint(0, 3)))
    rows += [(1000, "single", 2.5, 1), (1001, "nan", float("nan"), 1), (1002, "nan", None, 1),
             (1003, "const", 7.0, 2), (1004, "const", 7.0, 1), (1005, "wide", -1e308, 1), (1006, "wide", 1e308, 1),
             (1007, "wide", 0.0, 1)]
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), "id long, g string, v double, w int")


@pytest.fixture
def small_slices(spark):
    """Cut sorts into a given number of slices, however small they are."""
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def cut(slices: int) -> None:
        spark.conf.set("spark.sql.shuffle.partitions", slices)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    yield cut
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _expected(table, weighted: bool):
    args = (F.col("v"), F.array(*[F.lit(p) for p in PROBS])) + ((F.col("w"),) if weighted else ())
    src = table.filter(F.col("v").isNotNull() & ~F.isnan("v"))
    if weighted:
        src = src.filter(F.col("w") > 0)
    rows = src.groupBy("g").agg(F.percentile(*args).alias("q")).collect()
    return {r["g"]: r["q"] for r in rows}


def _got(df, size=len(PROBS)):
    out = {}
    for r in df.collect():
        out.setdefault(r["g"], [None] * size)[r["_pi"]] = r["q"]
    return out


@pytest.mark.parametrize("by", [[], ["g"]])
def test_bootstrap_median_agrees_with_real_resamples(spark, by):
    df = spark.createDataFrame([(i, float((i * 37) % 101) / 7.0, i % 3) for i in range(1, 700)] + [(0, 5.0, None)],
                               "id long, v double, g long")
    real = {r[0]: r for r in bootstrap_statistic(df, "v", ["id"], by, lambda x, f: F.percentile(x, 0.5, f), 400, 0.9, 5).collect()}
    ranked = {r[0]: r for r in bootstrap_statistic(df, "v", ["id"], by, median_statistic, 400, 0.9, 5).collect()}
    assert set(real) == set(ranked) and len(real) == (4 if by else 1)
    for k, r in ranked.items():
        assert (r.n, r.estimate) == (real[k].n, real[k].estimate)
        assert (r.lo, r.hi) == (None, None) if r.n == 1 else abs(r.lo - real[k].lo) < 0.5 and abs(r.hi - real[k].hi) < 0.5


def test_bootstrap_median_draws_no_resamples(spark, small):
    plan = ci_custom_statistic(spark, small)._jdf.queryExecution().toString()
    assert "InPandas" not in plan and "InArrow" not in plan
