"""Each series' mean mass as it was known at every month's end, kept up to date from new loads alone.

Replicate totals can be taken back: a month adds the rows that were loaded in
it and subtracts those that they replace, with the weights that these had. So
a refresh reads the rows loaded since the last one and the versions that they
correct, and goes on from the stored totals; it never recomputes a past month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bootlane.operators.vectors import NOISE, Totals, poisson_totals
from bootlane.plans.weighings import REPLICATES, SEED
from bootlane.session import work_dir
from bootlane.sources.masses import WEIGHING_COLUMNS, latest_per_key, usable
from bootlane.sources.tables import read_table
from bootlane.sources.versioned import append_results, batches, read_results

MONTH_ROW = ["month", "dataset_id", "n", "estimate", "lo", "hi"]
#: A stored row also tells its batch and up to which load it counts; a series' newest one holds its totals.
STORED = ("month date, dataset_id int, n long, estimate double, lo double, hi double, origin array<double>, sums array<double>, "
          "gross double, batch int, through timestamp_ntz")
PAIRS = ((0, 0),)


def changes(fresh: DataFrame, replaced: DataFrame) -> DataFrame:
    """What loads change in each month: rows with a ``sign`` of 1 that are put in, and of -1 that are taken back.

    ``fresh`` rows count from the month in which they were loaded; of several versions loaded in one month, the last.
    ``replaced`` holds the versions that counted before and that ``fresh`` rows correct.
    """
    versions = fresh.withColumn("month", F.trunc("loaded_at", "month")).unionByName(replaced.withColumn("month", F.lit(None).cast("date")))
    last = latest_per_key(versions, ["obs_id", "month"], ["loaded_at"])
    until = F.lead("month").over(Window.partitionBy("obs_id").orderBy(F.col("month").asc_nulls_first()))
    last = usable(last.withColumn("until", until)).select("obs_id", "dataset_id", "mass", "month", "until")
    steps = F.array(F.struct(F.col("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    return last.select("obs_id", "dataset_id", "mass", F.inline(steps)).where(F.col("month").isNotNull())


def running_intervals(parts: DataFrame, months: list) -> DataFrame:
    """Add up each series' changes month by month: an interval for every month that leaves it weighings.

    ``parts`` holds totals per series and month (null: those stored before the first month), at most one row for each.
    """
    low, high = 0.025, 0.975

    def add_up(frame: pd.DataFrame) -> pd.DataFrame:
        by_month = {None if pd.isna(m) else m: i for i, m in enumerate(frame["month"])}
        total, gross, rows = None, 0.0, []
        for month in [None, *months]:
            if month in by_month:
                row = frame.iloc[by_month[month]]
                part = Totals(np.asarray(row["origin"]), PAIRS, np.reshape(row["sums"], (3, -1)))
                total = part if total is None else total + part
                gross = max(gross, row["gross"] or 0.0, total.sums[2, 0])
            if month is None or total is None or round(total.sums[0, 0]) < 1:
                continue
            n, means = round(total.sums[0, 0]), total.mean()
            flat = total.sums[2, 0] - total.sums[1, 0] ** 2 / n <= NOISE * gross
            valid = means[1:][~np.isnan(means[1:])]
            lo, hi = (None, None) if n == 1 else (means[0], means[0]) if flat else np.quantile(valid, [low, high])
            rows.append((month, frame["dataset_id"].iloc[0], n, means[0], lo, hi, None, None, gross))
        if total is not None and rows and rows[-1][0] == months[-1]:
            rows[-1] = (*rows[-1][:6], total.origin, total.sums.reshape(-1), gross)
        elif total is not None:  # a series without weighings left keeps its totals, in a row that is no result
            rows.append((months[-1], frame["dataset_id"].iloc[0], 0, None, None, None, total.origin, total.sums.reshape(-1), gross))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STORED.split(", ")[:9]])

    return parts.groupBy("dataset_id").applyInPandas(add_up, STORED.split(", batch")[0])


def refresh_month_ends(masses: DataFrame, folder: str, replicates: int = REPLICATES, seed: int = SEED) -> None:
    """Bring the stored month ends in ``folder`` up to the newest load of ``masses``; without new rows, nothing happens.

    The newest month is stored as far as it is loaded and replaced by a later
    refresh that finds more of its rows. Months before it stay as they are.
    """
    spark = masses.sparkSession
    stored = read_results(spark, folder)
    through = stored.agg(F.max("through")).first()[0] if stored is not None else None
    rows = masses.select(*WEIGHING_COLUMNS)
    fresh = rows if through is None else rows.where(F.col("loaded_at") > F.lit(through))
    loaded = fresh.groupBy(F.trunc("loaded_at", "month").alias("month")).agg(F.max("loaded_at").alias("last")).orderBy("month").collect()
    if not loaded:
        return
    before = rows.limit(0) if through is None else latest_per_key(
        rows.where(F.col("loaded_at") <= F.lit(through)).join(fresh.select("obs_id"), "obs_id", "left_semi"), ["obs_id"], ["loaded_at"])
    parts = poisson_totals(changes(fresh, before), ["mass"], ["obs_id"], ["dataset_id", "month"], PAIRS, replicates, seed, sign="sign")
    parts = parts.withColumn("gross", F.lit(None).cast("double"))
    batch = len(batches(spark, folder)) + 1
    if stored is not None:
        held = stored.where((F.col("batch") == batch - 1) & F.col("origin").isNotNull())
        parts = parts.unionByName(held.select("dataset_id", F.lit(None).cast("date").alias("month"), "origin", "sums", "gross"))
    result = running_intervals(parts, [r.month for r in loaded])
    append_results(spark, folder, result.withColumn("batch", F.lit(batch)).withColumn("through", F.lit(loaded[-1].last)))


def month_ends(spark: SparkSession, folder: str) -> DataFrame:
    """The stored intervals, one row per month and series with weighings."""
    stored = read_results(spark, folder)
    if stored is None:
        stored = spark.createDataFrame([], STORED)
    newest = latest_per_key(stored.select(*MONTH_ROW, F.col("batch").alias("written")), ["month", "dataset_id"], ["written"])
    return newest.where("n > 0").select(*MONTH_ROW)


def ci_month_end(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Mean mass of each series with its 95% interval as known at every month's end."""
    folder = folder or work_dir(spark, "ci_month_end")
    refresh_month_ends(read_table(spark, base, "cat_masses"), folder)
    return month_ends(spark, folder)
