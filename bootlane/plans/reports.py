"""Reports on weighings: entry errors repaired, all subtotals with intervals, and colonies ranked with their uncertainty."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import bootstrap_ci
from bootlane.operators.groups import join_on_groups
from bootlane.operators.intervals import SUMMARY_COLUMNS, group_summary, summary_endpoints
from bootlane.operators.quantiles import quantile_columns
from bootlane.operators.vectors import mean_of, merge_totals, poisson_statistic, poisson_totals
from bootlane.plans.weighings import REPLICATES, SEED, SERIES, SERIES_COLONY, weighings
from bootlane.session import work_dir, written

#: Grams stand out by a factor of 1000; a size beyond the root of that, from the typical one, is nearer to grams.
GRAMS = 1000.0
#: Means closer than this count as equal.
EQUAL = "0.000000001D"


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(repaired, unusable)`` weighings with a mass: entry errors undone, and masses that say nothing.

    A mass of zero or infinity is unusable. A negative one has the wrong sign. A
    size far above the series' median size was entered in grams. Repaired rows
    keep the mass as ``entered``, and ``wrong_sign`` and ``in_grams`` tell what was done.
    """
    size = F.abs("mass")
    fit = (F.col("mass") != 0) & (size < float("inf"))
    good = rows.where(fit)
    typical = quantile_columns(good.withColumn("_size", size), "_size", SERIES, {"_typical": 0.5})
    found = join_on_groups(good, typical, SERIES).withColumn("entered", F.col("mass")).withColumn("wrong_sign", F.col("mass") < 0)
    found = found.withColumn("in_grams", size > F.col("_typical") * GRAMS ** 0.5)
    return found.withColumn("mass", size / F.when(F.col("in_grams"), GRAMS).otherwise(1.0)).drop("_typical"), rows.where(~fit)


def ci_repaired(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Mean mass of each series with its interval after repairing entry errors, next to the mean as entered.

    The repaired weighings and the unusable ones are written to tables of their own in ``folder``.
    """
    folder = folder or work_dir(spark, "ci_repaired")
    for part, name in zip(repair(weighings(spark, base)), ("repaired", "unusable")):
        part.write.parquet(f"{folder}/{name}")
    repaired, unusable = (spark.read.parquet(f"{folder}/{name}") for name in ("repaired", "unusable"))
    counts = repaired.groupBy("dataset_id").agg(
        F.count("*").alias("n"), F.lit(0).alias("dropped"), F.count_if("wrong_sign").alias("signs"),
        F.count_if("in_grams").alias("grams"), F.avg("entered").alias("raw_mean"))
    dropped = unusable.groupBy("dataset_id").agg(F.count("*").alias("dropped"))
    counts = counts.unionByName(dropped, allowMissingColumns=True).groupBy("dataset_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "dropped", "signs", "grams")), F.max("raw_mean").alias("raw_mean"))
    ci = bootstrap_ci(repaired, "mass", ["obs_id"], SERIES, replicates=REPLICATES, seed=SEED).select(*SERIES, "estimate", "lo", "hi")
    return join_on_groups(counts, ci, SERIES, "left")


def rollup_intervals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean ``mass`` with its interval for every subset of ``keys``: ``level, *keys, n, estimate, lo, hi``.

    Rows are resampled once, for the finest groups. Larger groups add up their
    parts' replicate totals, so a row has the same weights at every level.
    """
    finest = written(poisson_totals(rows, ["mass"], ["obs_id"], keys, [(0, 0)], REPLICATES, SEED), "rollup")
    subsets = [subset for n in range(len(keys) + 1) for subset in combinations(keys, n)]
    levels = [
        finest.select(F.lit("+".join(subset) or "all").alias("level"),
                      *(F.col(k) if k in subset else F.lit(None).cast(finest.schema[k].dataType).alias(k) for k in keys), "origin", "sums")
        for subset in subsets]
    by = ["level", *keys]
    totals = merge_totals(reduce(DataFrame.unionByName, levels), by, 1, [(0, 0)], group_summary, SUMMARY_COLUMNS)
    return summary_endpoints(totals, by, ["percentile"]).select(*by, F.col("n").cast("long"), "estimate", "lo", "hi")


def ci_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Mean mass with its interval for every series, colony and year, all their subtotals and the total."""
    return rollup_intervals(weighings(spark, base).withColumn("year", F.year("measured_at")), ["dataset_id", "colony", "year"])


def rank_groups(rows: DataFrame, parent: list[str], group: str) -> DataFrame:
    """Rank each parent's groups by mean ``mass``, the greatest first, with an interval of ranks and the chance of being first.

    Every replicate ranks the groups anew. Groups whose means are equal share a rank.
    """
    by = [*parent, group]
    found = poisson_statistic(rows, mean_of, ["mass"], ["obs_id"], by, replicates=REPLICATES, seed=SEED)
    means = F.posexplode(F.concat(F.array("estimate"), "replicates")).alias("b", "mean")
    greater = F.expr(f"count(1) OVER (PARTITION BY {', '.join(parent)}, b ORDER BY -mean "
                     f"RANGE BETWEEN UNBOUNDED PRECEDING AND {EQUAL} PRECEDING)")
    ranks = found.select(*by, "n", "estimate", means).where("mean IS NOT NULL").withColumn("rank", (greater + 1).cast("int"))
    drawn, several = F.when(F.col("b") > 0, F.col("rank")), F.col("n") > 1
    at = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY CASE WHEN b > 0 THEN rank END)").cast("int")
    out = ranks.groupBy(*by, "n", "estimate").agg(
        F.max(F.when(F.col("b") == 0, F.col("rank"))).alias("rank"), at(0.025).alias("rank_lo"), at(0.975).alias("rank_hi"),
        F.avg((drawn == 1).cast("int")).alias("p_top"))
    return out.select(*by, "n", "estimate", "rank", *(F.when(several, F.col(c)).alias(c) for c in ("rank_lo", "rank_hi", "p_top")))


def colony_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Each series' colonies ranked by repaired mean mass, to show which places are certain."""
    return rank_groups(repair(weighings(spark, base))[0], SERIES, SERIES_COLONY[-1])
