"""Jobs that expose the bootstrap distribution itself, and the resampling draws.

These read the same current weighings as the interval jobs and show what the
intervals are built from: replicate sizes, means and spreads, histograms of
the replicate means, the Poisson weights, the classic draw counts, a whole
resample kept as a table, a caller-supplied statistic, and a caller's table
function over each group's replicates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import Replicates
from bootlane.operators.groups import as_list, join_on_groups
from bootlane.operators.index import dense_index as dense_index_op
from bootlane.operators.intervals import vector_bounds
from bootlane.operators.quantiles import bootstrap_quantiles
from bootlane.operators.resample import (
    classic_setup,
    poisson_weights,
    prepare,
    pure_draw_counts,
    pure_draw_rows,
    pure_frequencies,
)
from bootlane.plans.weighings import REPLICATES, SEED, SERIES, weighings
from bootlane.sources.masses import current_weighings
from bootlane.sources.tables import read_table


def series_replicates(spark: SparkSession, base: str) -> Replicates:
    return Replicates(weighings(spark, base), "mass", ["obs_id"], SERIES, "poisson", REPLICATES, SEED)


def replicate_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Size, weighted mean and SD (divisor = size) of every Poisson replicate of every series."""
    mom = series_replicates(spark, base).moments
    return mom.select("dataset_id", F.col("b").cast("int").alias("b"), F.col("size").cast("long").alias("size"),
                      F.col("m_b").alias("mean"), F.col("s_b").alias("sd"))


def bootstrap_standard_error(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap standard error (SD of the replicate means) next to s / sqrt(n), per series."""
    reps = series_replicates(spark, base)
    se = reps.moments.groupBy("dataset_id").agg(F.stddev_samp("m_b").alias("se_boot"))
    out = reps.stats.join(se, "dataset_id", "left")
    return out.select("dataset_id", F.col("n").cast("long"),
                      F.when(F.col("n") >= 2, F.col("s") / F.sqrt(F.col("n"))).alias("se_formula"),
                      F.col("se_boot").cast("double"))


def replicate_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of each series' replicate means: bins of width s / (5 sqrt(n)) centred on multiples."""
    reps = series_replicates(spark, base)
    width = reps.stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "dataset_id", (F.col("s") / (F.lit(5.0) * F.sqrt(F.col("n")))).alias("width"))
    mb = reps.moments.filter(F.col("m_b").isNotNull()).select("dataset_id", "m_b").join(width, "dataset_id")
    mb = mb.withColumn("bin", F.ceil(F.col("m_b") / F.col("width") - F.lit(0.5)).cast("long"))
    counts = mb.groupBy("dataset_id", "bin").agg(F.count(F.lit(1)).alias("count"), F.first("width").alias("width"))
    total = F.sum("count").over(Window.partitionBy("dataset_id"))
    return counts.select("dataset_id", "bin", (F.col("bin") * F.col("width")).alias("center"),
                         F.col("count").cast("long"), (F.col("count") / total).alias("share"))


def replicate_quantile_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Every replicate mean next to its series' 2.5% and 97.5% bounds, as analytic window values."""
    mom = series_replicates(spark, base).moments.filter(F.col("m_b").isNotNull())
    w = Window.partitionBy("dataset_id")
    return mom.select(
        "dataset_id", F.col("b").cast("int").alias("b"), "m_b",
        F.percentile("m_b", 0.025).over(w).alias("lo"),
        F.percentile("m_b", 0.975).over(w).alias("hi"),
    )


def resample_poisson(spark: SparkSession, base: str, replicates: int = 100) -> DataFrame:
    """How often each Poisson weight occurs over all (weighing, replicate) pairs."""
    rows, _ = prepare(weighings(spark, base), "mass", ["obs_id"], SERIES, SEED)
    counts = poisson_weights(rows.select("_a", "_c"), replicates).groupBy("weight").agg(
        F.count(F.lit(1)).alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy())
    return counts.select(F.col("weight").cast("int"), F.col("pairs").cast("long"),
                         (F.col("pairs") / total).alias("share"))


def resample_pure(spark: SparkSession, base: str, replicates: int = 100) -> DataFrame:
    """How often each weighing is drawn over 100 classic replicates of its series."""
    w = weighings(spark, base)
    blocked, totals, _ = classic_setup(w, "mass", ["obs_id"], SERIES, replicates, SEED)
    blocked = blocked.withColumn("obs_id", F.col("_key").cast("long"))
    counts = pure_draw_counts(blocked, totals, SERIES, SEED, carry=["obs_id"])
    return counts.select("obs_id", "dataset_id", F.col("draws").cast("long"))


def resample_table(spark: SparkSession, base: str, dataset_id: int = 1) -> DataFrame:
    """One classic resample of a whole series as a table, every column kept.

    Null and NaN masses stay in: the resample is of rows, not of values.
    Draws are made per hash block in parallel and numbered 1 .. n through the
    running totals of the blocks; each draw is then joined back to its row.
    """
    cur = current_weighings(read_table(spark, base, "cat_masses")).filter(F.col("dataset_id") == dataset_id)
    blocked, totals, _ = classic_setup(cur, F.lit(0.0), ["obs_id"], [], 1, SEED)
    draws = pure_draw_rows(blocked, totals, [], SEED)
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_draws").over(
            Window.partitionBy("b").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("b", "_blk", "_offset")
    draws = draws.join(offsets, ["b", "_blk"]).select(
        (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long").alias("draw"), "_key")
    keyed = cur.withColumn("_key", F.col("obs_id").cast("string"))
    out = draws.join(keyed, "_key")
    return out.select("draw", "obs_id", "dataset_id", "cat_name", "colony", "mass", "measured_at", "loaded_at")


def dense_index(spark: SparkSession, base: str) -> DataFrame:
    """Each current weighing's 0-based rank by obs_id within its series."""
    w = weighings(spark, base).select("obs_id", "dataset_id")
    return dense_index_op(w, "obs_id", SERIES).select("obs_id", "dataset_id", F.col("idx").cast("long"))


class QuantileStatistic:
    """The p-quantile (linear rule) as a bootstrap statistic.

    Called as ``statistic(x, freq)`` it is the aggregate Column
    ``percentile(x, p, freq)``; ``bootstrap_statistic`` instead draws the ranks
    that resampled quantiles have, and looks those up.
    """

    def __init__(self, p: float):
        self.p = float(p)

    def __call__(self, x: Column, freq: Column) -> Column:
        return F.percentile(x, self.p, freq)


def bootstrap_statistic(df: DataFrame, value: str, key: list[str], by: list[str],
                        statistic: Callable[[Column, Column], Column], replicates: int = 1000,
                        level: float = 0.95, seed: int = SEED) -> DataFrame:
    """Percentile interval of a caller-supplied statistic over classic resamples.

    ``statistic(x, freq)`` must return an aggregate Column of the values ``x``
    repeated ``freq`` times, such as ``F.stddev``'s weighted form. Each replicate
    is then held as (value, frequency) pairs, so the work grows with rows times
    replicates. A ``QuantileStatistic`` needs no resample, and its work grows with
    the rows alone. Returns ``*by, n, estimate, lo, hi``.
    """
    by = as_list(by)
    if isinstance(statistic, QuantileStatistic):
        found = bootstrap_quantiles(df, value, by, statistic.p, replicates, seed)
    else:
        blocked, totals, stats = classic_setup(df, value, key, by, replicates, seed)
        resampled = pure_frequencies(blocked, totals, by, seed).select(*by, F.col("b").cast("int").alias("_b"), "_x", "_freq")
        sample = prepare(df, value, key, by, seed)[0].select(*by, F.lit(0).alias("_b"), "_x", F.lit(1).cast("long").alias("_freq"))
        per_replicate = resampled.unionByName(sample).groupBy(*by, "_b").agg(statistic(F.col("_x"), F.col("_freq")).alias("q"))
        found = join_on_groups(per_replicate, stats.select(*by, "n"), by)
    summary = found.groupBy(*by).agg(
        F.first("n").alias("n"), F.max(F.when(F.col("_b") == 0, F.col("q"))).alias("estimate"),
        F.collect_list(F.when(F.col("_b") > 0, F.col("q"))).alias("replicates"))
    lo, hi = vector_bounds(F.col("replicates"), level)
    several = F.col("n") > 1
    return summary.select(
        *by, F.col("n").cast("long"), F.col("estimate").cast("double"), F.when(several, lo).alias("lo"), F.when(several, hi).alias("hi"))


# The median with linear interpolation between the two middle values.
median_statistic = QuantileStatistic(0.5)


def ci_custom_statistic(spark: SparkSession, base: str) -> DataFrame:
    """Median mass per series with a 95% classic-bootstrap percentile interval."""
    return bootstrap_statistic(weighings(spark, base), "mass", ["obs_id"], SERIES, median_statistic,
                               REPLICATES, 0.95, SEED)


REPLICATE_SUMMARY_SCHEMA = "dataset_id int, statistic string, value double"


def summarize_distribution(pdf: pd.DataFrame) -> pd.DataFrame:
    """A caller's table function: shape of one series' bootstrap distribution.

    Gets the B replicate rows of one group and returns one row per statistic:
    mean, SD, skewness and bias of the replicate means, and the share of
    empty replicates.
    """
    mb = pdf["m_b"].dropna().to_numpy(dtype=np.float64)
    m = float(pdf["m"].iloc[0])
    out = {"mean": np.nan, "sd": np.nan, "skewness": np.nan, "bias": np.nan}
    if len(mb):
        out["mean"] = float(mb.mean())
        out["bias"] = float(mb.mean() - m)
    if len(mb) > 1:
        sd = float(mb.std(ddof=1))
        out["sd"] = sd
        if sd > 0:
            out["skewness"] = float(((mb - mb.mean()) ** 3).mean() / mb.std(ddof=0) ** 3)
    out["empty_share"] = float(pdf["m_b"].isna().mean())
    return pd.DataFrame({
        "dataset_id": np.full(len(out), int(pdf["dataset_id"].iloc[0]), dtype=np.int32),
        "statistic": list(out.keys()),
        "value": list(out.values()),
    })


def apply_to_replicates(reps: Replicates, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on each group's replicate rows (``*by, b, size, m_b, s_b, t_b, n, m, s``).

    Each call gets at most B rows, so the table function never sees the data
    itself, only its bounded bootstrap summary.
    """
    return reps.moments.groupBy(*reps.by).applyInPandas(fn, schema=schema)


def group_table_function(spark: SparkSession, base: str) -> DataFrame:
    """A caller's table function applied to every series' bootstrap replicates."""
    return apply_to_replicates(series_replicates(spark, base), summarize_distribution, REPLICATE_SUMMARY_SCHEMA)
