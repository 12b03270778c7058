"""Plan shapes that matter at scale."""

from __future__ import annotations

from bootlane.operators.index import dense_index
from bootlane.operators.resample import poisson_sums, prepare


def test_column_fan_out_has_no_exchange_before_partial_aggregate(spark):
    df = spark.range(1000).selectExpr("id", "id % 5 AS g", "CAST(id AS DOUBLE) AS v")
    rows, _ = prepare(df, "v", ["id"], ["g"], 1)
    sums = poisson_sums(rows, ["g"], 50)
    assert len(sums.collect()) == 5 * 50
    text = sums._jdf.queryExecution().sparkPlan().toString()
    lines = text.splitlines()
    gen = next(i for i, line in enumerate(lines) if "Generate" in line)
    partial = next(i for i, line in enumerate(lines) if "partial_sum" in line)
    assert partial < gen
    assert not any("Exchange" in line for line in lines[partial:gen])
    assert not any("Python" in line or "ArrowEval" in line for line in lines[partial:gen])
    assert "BroadcastNestedLoopJoin" not in text


def test_dense_index_has_no_single_partition_window(spark):
    df = spark.range(5000).selectExpr("id * 7 AS k", "id % 3 AS g")
    text = dense_index(df, "k", ["g"])._jdf.queryExecution().sparkPlan().toString()
    assert "SinglePartition" not in text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_window_only_over_partition_counts(spark):
    from bootlane.operators.index import global_position

    df = spark.range(4000).selectExpr("CAST(id % 97 AS STRING) AS label", "id")
    text = _plan(global_position(df, ["label", "id"]))
    assert text.count("Window ") <= 1
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_bca_intervals_do_not_join_replicates(spark):
    """The arrays of replicates stay where they were made, however many groups there are."""
    from bootlane.operators.bootstrap import Replicates

    df = spark.range(3000).selectExpr("id", "id % 300 AS g", "CAST(id % 17 AS DOUBLE) AS x")
    text = _plan(Replicates(df, "x", ["id"], ["g"], replicates=50).intervals(["percentile", "bca"]))
    assert "Join" not in text


def test_skewness_comes_with_the_replicates(spark):
    """Sums of squares and cubes about the mean, merged from parts, equal those taken at once."""
    import numpy as np

    from bootlane.operators.intervals import SKEW_PAIRS, skewed_summary
    from bootlane.operators.vectors import Totals

    x = np.array([1e3, 1001.0, 1007.5, 1030.0, 999.0])
    hashes, one = np.arange(5), np.ones(5)
    parts = [Totals.of(hashes[p], hashes[p], one[p], x[p, None], SKEW_PAIRS, np.arange(1, 9)) for p in (slice(0, 2), slice(2, 5))]
    d = x - x.mean()
    assert np.allclose(skewed_summary(parts[0] + parts[1])[-2:], [(d ** 2).sum(), (d ** 3).sum()])


def test_no_task_sorts_a_whole_group_for_its_mean(spark):
    df = spark.range(300_000).selectExpr("id", "id % 2 AS g", "CAST(id AS DOUBLE) AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # so that the rows count as many
    try:
        rows, _ = prepare(df, "v", ["id"], ["g"], 1)
        text = rows._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
