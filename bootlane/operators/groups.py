"""Group-key helpers: null-safe joins on grouping columns and per-group statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_list(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


def join_on_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``right`` onto ``left`` on the grouping columns, treating nulls as equal.

    A null group key is a group of its own, so a plain equi-join would lose
    it.  ``eqNullSafe`` keeps it and still plans as a hash or sort-merge
    equi-join.  With no grouping columns, ``right`` must hold one row and is
    attached to every row of ``left``.
    """
    by = list(by)
    if not by:
        return left.crossJoin(right)
    renamed = right.withColumnsRenamed({k: f"_gk{i}" for i, k in enumerate(by)})
    cond = [left[k].eqNullSafe(renamed[f"_gk{i}"]) for i, k in enumerate(by)]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"_gk{i}" for i in range(len(by))])


def clean_measure(df: DataFrame, value: str | Column, by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows with a usable measure: the value cast to double, null and NaN dropped.

    Returns the grouping columns, the columns in ``keep`` and ``_x``.
    """
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    cols = [F.col(k) for k in by] + [F.col(k) for k in keep if k not in by] + [x.alias("_x")]
    out = df.select(*cols)
    return out.filter(F.col("_x").isNotNull() & ~F.isnan(F.col("_x")))


def sample_stats(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: n, mean m, sample SD s (divisor n - 1), min and max of ``_x``.

    One hash aggregate with a partial step on each task; one row per group.
    The mean of equal values is that value, free of the rounding of sum / n.
    """
    by = list(by)
    constant = F.min("_x") == F.max("_x")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.when(constant, F.min("_x")).otherwise(F.avg("_x")).alias("m"),
        F.stddev_samp("_x").alias("s"),
        F.min("_x").alias("xmin"),
        F.max("_x").alias("xmax"),
    ]
    if by:
        return clean.groupBy(*by).agg(*aggs)
    return clean.agg(*aggs)
