"""Replicate vectors and the statistics made from them, against direct refits with the same weights."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import numpy as np
import pytest

from bootlane.functions.draws import py_row_words
from bootlane.operators.resample import np_poisson_weights
from bootlane.operators.vectors import FOLD_ROWS, mean_of, poisson_statistic, poisson_totals
from bootlane.plans import weighings


def weights(keys, replicates, seed=42):
    """Weights of rows (by key text) in the sample (all 1) and each replicate."""
    words = np.array([py_row_words(seed, key) for key in keys])
    drawn = np_poisson_weights(words[:, 0], words[:, 1], np.arange(1, replicates + 1))
    return np.column_stack([np.ones(len(keys)), drawn])


def test_totals_of_large_and_small_groups(spark):
    rows = spark.range(8 * FOLD_ROWS).selectExpr(
        "id", "if(id % 3 = 0, if(id % 9 = 0, null, id div 100), -1) AS g", "if(id % 2 = 0, 'x', null) AS h", "1e9 + sqrt(id) AS v",
        "if(id % 7 = 0, -1, 1) AS s").repartition(5)
    got = poisson_totals(rows, ["v"], ["id"], ["g", "h"], pairs=[(0, 0)], replicates=20, sign="s").collect()
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r.g, r.h].append(r)
    assert len(got) == len(groups) > 30
    for r in got:
        own = groups[r.g, r.h]
        w = weights([str(x.id) for x in own], 20) * np.array([x.s for x in own])[:, None]
        d = np.array([x.v for x in own]) - r.origin[0]
        assert abs(d).min() == 0  # the origin is one of the values
        np.testing.assert_allclose(np.reshape(r.sums, (3, 21)), [w.sum(0), d @ w, d * d @ w], rtol=1e-9, atol=1e-6)


def test_group_may_need_its_own_replicates(spark):
    rows = spark.range(600).selectExpr("id", "id % 2 AS g", "id AS v")
    got = poisson_totals(rows, ["v"], ["id"], ["g"], numbers=lambda key: np.array([3, 8]) if key == (0,) else np.array([], np.int64))
    found = {r.g: np.reshape(r.sums, (2, -1)) for r in got.collect()}
    assert {g: s.shape[1] for g, s in found.items()} == {0: 3, 1: 1}
    assert list(found[0][0]) == list(weights([str(i) for i in range(0, 600, 2)], 8).sum(0)[[0, 3, 8]])


def test_rows_are_not_shuffled_by_group(spark, small):
    """Only partial results go to their group's task, and nothing is joined."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = poisson_statistic(weighings.weighings(spark, small), mean_of, ["mass"], ["obs_id"], ["dataset_id"])
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = [line for line in plan.splitlines() if "Exchange" in line or "MapInArrow" in line or "Join" in line]
    assert [("dataset_id" if "hashpartitioning(dataset_id" in s else "obs_id") if "Exchange" in s else "map" for s in steps] == [
        "map", "dataset_id", "map", "obs_id"]


def weighed(spark, rows):
    """Made-up weighings from (series, colony, cat, mass, day of 2025)."""
    start = datetime.datetime(2025, 1, 1, 7, 30)
    return spark.createDataFrame(
        [(i, s, colony, cat, float(mass), start + datetime.timedelta(days=day)) for i, (s, colony, cat, mass, day) in enumerate(rows)],
        "obs_id long, dataset_id int, colony string, cat_name string, mass double, measured_at timestamp_ntz")
