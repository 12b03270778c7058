"""How far each subgroup's mean lies from its parent group's mean, with a bootstrap interval.

A colony's weighings are part of their series, so the colony mean and the
series mean are not independent.  Poisson weights are keyed on the row and
the replicate, not on the grouping, so every row carries the same weight in
the colony's replicate and in the series' replicate, and the difference of
the two replicate means carries that dependence.  Moment sums add up, so the
parent's replicate sums are the sums of its subgroups' sums: one fan-out at
the finer level serves both, and no second pass over the rows is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import Replicates
from bootlane.operators.groups import as_list, join_on_groups
from bootlane.operators.intervals import check_level, linear_quantile


def subgroup_differences(reps: Replicates, parent: Sequence[str], level: float = 0.95) -> DataFrame:
    """Percentile interval of (subgroup mean - parent mean) for every subgroup.

    ``reps`` must be Poisson replicates grouped by the subgroup keys, which
    include the ``parent`` keys.  Returns ``*by, n, parent_n, estimate, lo,
    hi, valid_replicates``; a replicate counts when both its subgroup and its
    parent drew at least one row.  A subgroup of one row gets null endpoints.
    """
    by = reps.by
    parent = as_list(parent)
    if reps.kind != "poisson":
        raise ValueError("differences need Poisson replicates, whose weights are shared between groupings")
    if not set(parent) < set(by):
        raise ValueError(f"parent keys {parent} must be a strict part of the grouping {by}")
    check_level(level)
    stats = reps.stats.select(*by, "n", "m")
    parent_stats = stats.groupBy(*parent).agg(
        F.sum("n").alias("parent_n"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("_pm"))
    sums = join_on_groups(reps.sums, stats, by)
    sums = join_on_groups(sums, parent_stats, parent)
    # Each subgroup's sums re-centred on the parent mean, then added up per parent and replicate.
    sums = sums.withColumn("_ps1", F.col("S1") + (F.col("m") - F.col("_pm")) * F.col("W"))
    per_parent = sums.groupBy(*parent, "b").agg(F.sum("W").alias("_pw"), F.sum("_ps1").alias("_psum"))
    j = join_on_groups(sums, per_parent, parent + ["b"])
    diff = (F.col("m") - F.col("_pm")) + F.col("S1") / F.col("W") - F.col("_psum") / F.col("_pw")
    j = j.select(*by, "n", "parent_n", "m", "_pm",
                 F.when((F.col("W") > 0) & (F.col("_pw") > 0), diff).alias("_d"))
    summary = j.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("parent_n").alias("parent_n"),
        (F.first("m") - F.first("_pm")).alias("estimate"),
        F.sort_array(F.collect_list("_d")).alias("_arr"))
    alpha = 1.0 - float(level)
    size = F.size("_arr")
    several = F.col("n") >= F.lit(2)
    return summary.select(
        *by, F.col("n").cast("long"), F.col("parent_n").cast("long"), F.col("estimate").cast("double"),
        F.when(several, linear_quantile(F.col("_arr"), size, alpha / 2.0)).alias("lo"),
        F.when(several, linear_quantile(F.col("_arr"), size, 1.0 - alpha / 2.0)).alias("hi"),
        size.cast("int").alias("valid_replicates"))
