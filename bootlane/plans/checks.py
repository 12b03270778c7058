"""Repeated trials of interval methods on small series, kept in a results table that a stopped check resumes.

The planned grid of trials decides what is drawn: a trial with a stored
result is never computed again. New results are appended kind by kind, each as
a batch of its own, so the table as it was before stays readable and a stop
loses at most the kind in progress.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import trial_summaries
from bootlane.operators.groups import join_on_groups
from bootlane.operators.intervals import replicate_moments, summarize_replicates, summary_endpoints
from bootlane.operators.resample import classic_setup, pure_sums
from bootlane.plans.trials import runs
from bootlane.plans.weighings import REPLICATES, SEED, SERIES, weighings
from bootlane.session import work_dir
from bootlane.sources.masses import latest_per_key
from bootlane.sources.tables import read_table
from bootlane.sources.versioned import append_results, batches, read_results

#: What tells trials apart, and what a trial yields.
TRIAL = ["dataset_id", "kind", "type", "trial"]
MEASURES = ["avg", "lo", "hi"]
METHODS = {"percent": "percentile", "student": "student"}
TRIALS = 100


def trial_grid(catalog: DataFrame, size_order: int = 2, trials: int = TRIALS) -> DataFrame:
    """All planned trials: both resampling kinds and interval types for each series of a planned size."""
    axes = [F.explode(F.array(*map(F.lit, names))).alias(axis) for axis, names in (("kind", ("poisson", "pure")), ("type", METHODS))]
    grid = catalog.where(F.col("num_cats_order") == size_order).select("dataset_id", axes[0]).select("*", axes[1])
    return grid.select("*", F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial"))


def finished_trials(all_runs: DataFrame, tool: str = "postgres") -> DataFrame:
    """The result of the latest successful run of each trial by ``tool``; ties go to the larger run_id."""
    done = all_runs.where((F.col("tool") == tool) & (F.col("replicates") == REPLICATES) & F.col("measure_avg").isNotNull())
    done = done.select(*TRIAL, "finished_at", "run_id", F.col("measure_avg").alias("avg"), F.col("measure_lo").alias("lo"),
                       F.col("measure_hi").alias("hi"))
    return latest_per_key(done, TRIAL, ["finished_at", "run_id"]).select(*TRIAL, *MEASURES)


def slots(missing: DataFrame) -> DataFrame:
    """``missing`` trials of one kind with a ``slot`` each, counted from 0 in every series."""
    order = Window.partitionBy("dataset_id").orderBy("type", "trial")
    return missing.withColumn("slot", F.row_number().over(order) - 1)


def poisson_trials(rows: DataFrame, todo: DataFrame) -> DataFrame:
    """Replicate summaries of each slot. A trial's replicate numbers are its own, whatever else is drawn."""
    numbers: dict[int, list] = {}
    for r in todo.orderBy("dataset_id", "slot").collect():  # the grid: a few hundred rows a series
        first = (list(METHODS).index(r.type) * TRIALS + r.trial - 1) * REPLICATES
        numbers.setdefault(r.dataset_id, []).append(np.arange(first + 1, first + REPLICATES + 1))
    wanted = {series: np.concatenate(parts) for series, parts in numbers.items()}

    series = join_on_groups(rows, todo.select("dataset_id").distinct(), SERIES, "left_semi")
    return trial_summaries(series, "mass", "obs_id", SERIES, REPLICATES, SEED, numbers=lambda key: wanted[key[0]])


def pure_trials(rows: DataFrame, todo: DataFrame, seed: int) -> DataFrame:
    """Replicate summaries of each slot from classic resampling; each use needs a ``seed`` of its own."""
    needed = todo.groupBy("dataset_id").agg((F.count("*") * REPLICATES).alias("needed"))
    most = needed.agg(F.max("needed")).first()[0]
    blocked, totals, stats = classic_setup(join_on_groups(rows, needed, SERIES, "left_semi"), "mass", ["obs_id"], SERIES, most, seed)
    totals = join_on_groups(totals, needed, SERIES).where("b <= needed").drop("needed")
    slot = F.expr(f"CAST((b - 1) DIV {REPLICATES} AS INT)")
    moments = replicate_moments(pure_sums(blocked, totals, SERIES, seed), stats, SERIES, "pure").withColumn("slot", slot)
    found = join_on_groups(summarize_replicates(moments, [*SERIES, "slot"]), stats, SERIES)
    return found.withColumn("_constant", (F.col("n") >= 2) & (F.col("xmin") == F.col("xmax")))


def run_trials(rows: DataFrame, missing: DataFrame, kind: str, seed: int) -> DataFrame:
    """Compute the missing trials of one kind: ``TRIAL`` and ``MEASURES``. A series without weighings has null measures."""
    todo = slots(missing.where(F.col("kind") == kind))
    found = poisson_trials(rows, todo) if kind == "poisson" else pure_trials(rows, todo, seed)
    ends = summary_endpoints(found, ["dataset_id", "slot"], list(METHODS.values()))
    method = F.create_map(*(F.lit(x) for pair in METHODS.items() for x in pair))[F.col("type")]
    return todo.withColumn("method", method).join(ends, ["dataset_id", "slot", "method"], "left").select(
        *TRIAL, F.col("estimate").alias("avg"), "lo", "hi")


def check_trials_resume(spark: SparkSession, base: str, results_path: str | None = None) -> DataFrame:
    """Every planned trial with its result: kept from earlier runs where there is one, else computed and stored."""
    results_path = results_path or work_dir(spark, "check_trials_resume")
    grid = trial_grid(read_table(spark, base, "cat_datasets"))
    kept = finished_trials(runs(spark, base))
    rows = weighings(spark, base)
    for kind in ("poisson", "pure"):
        missing = grid.where(F.col("kind") == kind).join(kept, TRIAL, "left_anti")
        stored = read_results(spark, results_path)
        if stored is not None:
            missing = missing.join(stored, TRIAL, "left_anti")
        if missing.limit(1).count():
            append_results(spark, results_path, run_trials(rows, missing, kind, SEED + len(batches(spark, results_path))))
    results = kept.withColumn("source", F.lit("kept"))
    stored = read_results(spark, results_path)
    if stored is not None:
        results = results.unionByName(
            stored.select(*TRIAL, *MEASURES).join(kept, TRIAL, "left_anti").withColumn("source", F.lit("new")))
    return grid.join(results, TRIAL).select(*TRIAL, "source", *MEASURES)
