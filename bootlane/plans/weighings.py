"""Interval jobs on the weighing series: one interval (or a panel) per series or group.

Every job reads the current weighings (latest load per observation) with a
usable mass, keys each row on ``obs_id`` for its seeded draws, and groups by
series (``dataset_id``) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import Replicates, bootstrap_ci, trial_summaries
from bootlane.operators.contrasts import subgroup_differences
from bootlane.operators.intervals import classic_endpoints, summary_endpoints
from bootlane.operators.groups import clean_measure, join_on_groups, sample_stats
from bootlane.sources.masses import current_weighings, usable
from bootlane.sources.tables import read_table

SEED = 42
REPLICATES = 1000
SERIES = ["dataset_id"]
SERIES_COLONY = ["dataset_id", "colony"]


def weighings(spark: SparkSession, base: str) -> DataFrame:
    """Current weighings with a usable mass."""
    return usable(current_weighings(read_table(spark, base, "cat_masses")))


def _ci_columns(df: DataFrame, by: list[str], with_valid: bool = True, with_method: bool = False) -> DataFrame:
    cols = [F.col(k) for k in by]
    if with_method:
        cols.append(F.col("method"))
    cols += [F.col("n").cast("long").alias("n"), F.col("estimate").cast("double").alias("estimate"),
             F.col("lo").cast("double").alias("lo"), F.col("hi").cast("double").alias("hi")]
    if with_valid:
        cols.append(F.col("valid_replicates").cast("int").alias("valid_replicates"))
    return df.select(*cols)


def series_interval(spark: SparkSession, base: str, kind: str, method: str) -> DataFrame:
    """One bootstrap interval per series for one resampling kind and method."""
    ci = bootstrap_ci(weighings(spark, base), "mass", ["obs_id"], SERIES, kind=kind, method=method,
                      replicates=REPLICATES, seed=SEED)
    return _ci_columns(ci, SERIES)


def ci_poisson_percentile(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% Poisson-bootstrap percentile interval."""
    return series_interval(spark, base, "poisson", "percentile")


def ci_poisson_student(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% Poisson-bootstrap studentized interval."""
    return series_interval(spark, base, "poisson", "student")


def ci_pure_percentile(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% classic-bootstrap percentile interval."""
    return series_interval(spark, base, "pure", "percentile")


def ci_pure_student(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% classic-bootstrap studentized interval."""
    return series_interval(spark, base, "pure", "student")


def ci_basic(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% basic (reflected) Poisson-bootstrap interval."""
    return series_interval(spark, base, "poisson", "basic")


def ci_bca(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% bias-corrected and accelerated interval."""
    return series_interval(spark, base, "poisson", "bca")


def ci_order_rule(spark: SparkSession, base: str) -> DataFrame:
    """Percentile and studentized intervals per series under the (B + 1)p quantile rule."""
    reps = Replicates(weighings(spark, base), "mass", ["obs_id"], SERIES, "poisson", REPLICATES, SEED)
    ci = reps.intervals(["percentile", "student"], 0.95, quantile_rule="order")
    return _ci_columns(ci, SERIES, with_method=True)


def ci_level_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Percentile intervals at levels 0.80, 0.90, 0.95 and 0.99 from one set of replicates."""
    reps = Replicates(weighings(spark, base), "mass", ["obs_id"], SERIES, "poisson", REPLICATES, SEED)
    parts = None
    for level in (0.80, 0.90, 0.95, 0.99):
        one = reps.intervals(["percentile"], level).withColumn("level", F.lit(level))
        parts = one if parts is None else parts.unionByName(one)
    return parts.select("dataset_id", F.col("level").cast("double"), F.col("n").cast("long"),
                        F.col("estimate").cast("double"), F.col("lo").cast("double"), F.col("hi").cast("double"))


def ci_by_colony(spark: SparkSession, base: str) -> DataFrame:
    """Poisson percentile interval for every (series, colony) group in one job."""
    ci = bootstrap_ci(weighings(spark, base), "mass", ["obs_id"], SERIES_COLONY, kind="poisson",
                      method="percentile", replicates=REPLICATES, seed=SEED)
    return _ci_columns(ci, SERIES_COLONY)


def ci_colony_difference(spark: SparkSession, base: str) -> DataFrame:
    """How far each colony's mean mass lies from its series' mean, with a 95% Poisson percentile interval.

    One fan-out at (series, colony) level gives both the colony and the
    series replicate means from the same weights; an interval that excludes 0
    marks a colony whose cats weigh differently from the rest of the series.
    """
    reps = Replicates(weighings(spark, base), "mass", ["obs_id"], SERIES_COLONY, "poisson", REPLICATES, SEED)
    return subgroup_differences(reps, SERIES, 0.95)


def ci_flat_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Per-group percentile intervals that fall back to the replicate range when it is tiny."""
    reps = Replicates(weighings(spark, base), "mass", ["obs_id"], SERIES_COLONY, "poisson", REPLICATES, SEED)
    ci = reps.intervals(["percentile"], 0.95, min_spread=0.001)
    return ci.select("dataset_id", "colony", F.col("n").cast("long"), F.col("estimate").cast("double"),
                     F.col("lo").cast("double"), F.col("hi").cast("double"), F.col("flat").cast("boolean"))


def _catalog_sigma(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cat_datasets").select("dataset_id", F.col("true_sd").alias("sigma"))


def ci_z(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% normal interval from the catalog's known SD."""
    stats = sample_stats(clean_measure(weighings(spark, base), "mass", SERIES), SERIES)
    stats = stats.join(_catalog_sigma(spark, base), "dataset_id", "inner")
    ci = classic_endpoints(stats, SERIES, ["z"], 0.95, sigma=F.col("sigma"))
    return _ci_columns(ci, SERIES, with_valid=False)


def ci_t(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per series with a 95% Student's t interval."""
    stats = sample_stats(clean_measure(weighings(spark, base), "mass", SERIES), SERIES)
    return _ci_columns(classic_endpoints(stats, SERIES, ["t"], 0.95), SERIES, with_valid=False)


def ci_1pt96(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass per (series, colony) with the 1.96-standard-error rule of thumb."""
    stats = sample_stats(clean_measure(weighings(spark, base), "mass", SERIES_COLONY), SERIES_COLONY)
    return _ci_columns(classic_endpoints(stats, SERIES_COLONY, ["1.96"]), SERIES_COLONY, with_valid=False)


def ci_method_panel(spark: SparkSession, base: str) -> DataFrame:
    """Seven interval methods side by side per series, bootstrap ones from shared replicates."""
    w = weighings(spark, base)
    reps = Replicates(w, "mass", ["obs_id"], SERIES, "poisson", REPLICATES, SEED)
    boot = reps.intervals(["basic", "percentile", "student", "bca"], 0.95)
    stats = reps.stats.join(_catalog_sigma(spark, base), "dataset_id", "left")
    classic = classic_endpoints(stats, SERIES, ["z", "t", "1.96"], 0.95, sigma=F.col("sigma"))
    out = _ci_columns(boot, SERIES, with_valid=False, with_method=True).unionByName(
        _ci_columns(classic, SERIES, with_valid=False, with_method=True))
    return out


def ci_repeated_trials(spark: SparkSession, base: str, trials: int = 20) -> DataFrame:
    """A series' Poisson percentile interval repeated in 20 independent trials.

    All trials run in one job: trial t takes the replicates (t - 1) B + 1 .. t B
    of one pass, so trials use independent draws.
    """
    found = trial_summaries(weighings(spark, base), "mass", "obs_id", SERIES, REPLICATES, SEED, trials)
    ci = summary_endpoints(found, SERIES + ["slot"], ["percentile"], 0.95)
    return ci.select("dataset_id", (F.col("slot") + 1).alias("trial"), F.col("n").cast("long"), F.col("estimate").cast("double"),
                     F.col("lo").cast("double"), F.col("hi").cast("double"))
