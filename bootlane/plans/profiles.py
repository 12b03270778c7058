"""Keeping the weighing table current, and describing it.

The current-weighings table, its quarantine of unusable masses, lateness of
loads, CSV exports in the layout the databases load, catalog drift, per-series
profiles, a named listing, the 1.96 rule's true level per group, and the
synthetic series generated from the catalog.
"""

from __future__ import annotations

import math
import unicodedata
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bootlane.functions.distributions import t_central_prob
from bootlane.operators.groups import clean_measure, sample_stats
from bootlane.operators.index import global_position
from bootlane.operators.quantiles import quantile_columns
from bootlane.plans.weighings import SERIES, SERIES_COLONY, weighings
from bootlane.session import work_dir
from bootlane.sources.catalog import dealt_by_series
from bootlane.sources.csv import load_csv_typed
from bootlane.sources.masses import WEIGHING_COLUMNS, current_weighings, null_quarantine
from bootlane.sources.tables import read_table
from bootlane.sources.versioned import list_names, merge_latest, rename_in

SYNTHETIC_SEED = 8248246


def masses_current(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the weighing table into a current-weighings table keyed on obs_id.

    The merge keeps, per obs_id, the row with the latest ``loaded_at``; it is
    run twice on the same input to show that a rerun changes nothing, and the
    final version is returned.
    """
    target = target or work_dir(spark, "masses_current")
    masses = read_table(spark, base, "cat_masses").select(*WEIGHING_COLUMNS)
    merge_latest(spark, target, masses, ["obs_id"], ["loaded_at"])
    return merge_latest(spark, target, masses, ["obs_id"], ["loaded_at"]).select(*WEIGHING_COLUMNS)


def masses_null_quarantine(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Current weighings without a usable mass, written to their own table with a reason."""
    target = target or work_dir(spark, "masses_null_quarantine")
    bad = null_quarantine(current_weighings(read_table(spark, base, "cat_masses")))
    bad.write.mode("errorifexists").parquet(target + "/quarantine")
    return spark.read.parquet(target + "/quarantine").select(*WEIGHING_COLUMNS, "reason")


def masses_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per series and day of weighing: how many weighings reached the table over a day late."""
    cur = current_weighings(read_table(spark, base, "cat_masses"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("measured_at"), F.col("loaded_at"))
    cur = cur.select("dataset_id", F.to_date("measured_at").alias("day"), delay_us.alias("_delay"))
    out = cur.groupBy("dataset_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > F.lit(24 * 3600 * 1_000_000)).alias("late"),
        F.max("_delay").alias("_max"),
    )
    return out.select("dataset_id", "day", F.col("rows").cast("long"), F.col("late").cast("long"),
                      (F.col("late") / F.col("rows")).alias("late_share"),
                      (F.col("_max") / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"))


def export_series_csv(current: DataFrame, catalog: DataFrame, folder: str) -> None:
    """Write each series as a CSV folder named after its file, header ``id,mass``.

    One job writes all series, partitioned by file name, and each finished
    folder then gets the plain name; an earlier export in the same folder is
    replaced.
    """
    rows = current.join(catalog.select("dataset_id", "file"), "dataset_id").select(
        F.col("obs_id").alias("id"), "mass", "file")
    (dealt_by_series(rows, "file").write.mode("overwrite").partitionBy("file")
     .option("header", True).csv(folder))
    for written in list_names(current.sparkSession, folder):
        if written.startswith("file="):
            rename_in(current.sparkSession, folder, written, unquote(written[len("file="):]))


def read_series_csv(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    """Read an export back with declared types, as a strict load would; the folder name gives the series."""
    back = load_csv_typed(spark, f"{folder}/*", "id BIGINT, mass DOUBLE", required=["id", "mass"])
    folder_name = F.substring_index(F.substring_index(F.input_file_name(), "/", -2), "/", 1)
    back = back.withColumn("file", F.url_decode(folder_name))
    return back.join(catalog.select("dataset_id", "file"), "file").select("dataset_id", "id", "mass")


def masses_export_csv(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Export current usable weighings as per-series CSV folders and read them back typed."""
    folder = folder or work_dir(spark, "masses_export_csv")
    catalog = read_table(spark, base, "cat_datasets")
    export_series_csv(weighings(spark, base), catalog, folder)
    return read_series_csv(spark, folder, catalog)


def catalog_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each catalog series' observed mean and SD against its planned values, with a z score."""
    stats = sample_stats(clean_measure(weighings(spark, base), "mass", SERIES), SERIES)
    cat = read_table(spark, base, "cat_datasets").select("dataset_id", "true_mean", "true_sd")
    j = cat.join(stats, "dataset_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    z = F.when((n > 0) & (F.col("true_sd") != 0),
               (F.col("m") - F.col("true_mean")) / (F.col("true_sd") / F.sqrt(n.cast("double"))))
    return j.select("dataset_id", n.alias("n"), F.col("m").alias("mean"),
                    F.when(n >= 2, F.col("s")).alias("sd"), "true_mean", "true_sd", z.alias("z"))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per series: rows, missing masses, quartiles, mean, extremes and number of colonies."""
    cur = current_weighings(read_table(spark, base, "cat_masses"))
    ok = F.col("mass").isNotNull() & ~F.isnan(F.col("mass"))
    good = F.when(ok, F.col("mass"))
    out = cur.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("missing"),
        F.min(good).alias("min"),
        F.avg(good).alias("mean"),
        F.max(good).alias("max"),
        F.countDistinct("colony").alias("colonies"),
    )
    # Quartiles by rank, so that no task holds a whole series' values.
    quartiles = quantile_columns(cur, "mass", ["dataset_id"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = out.join(quartiles, "dataset_id", "left")
    return out.select("dataset_id", F.col("rows").cast("long"), F.col("missing").cast("long"), "min",
                      "q1", "median", "q3", "mean", "max", F.col("colonies").cast("long"))


def _nfc_labels(names: pd.Series) -> pd.Series:
    return names.map(lambda s: "" if s is None else unicodedata.normalize("NFC", s.strip(" ")))


def nfc_label(names) -> F.Column:
    """Name as a label: spaces trimmed, Unicode NFC form, empty for a missing name."""
    return F.pandas_udf(_nfc_labels, T.StringType())(names)


def listing_with_summary(spark: SparkSession, base: str, dataset_id: int = 9) -> DataFrame:
    """One series' cats by name with masses rounded to 0.1, then its mean and SD rows.

    Rows are numbered in (label, obs_id) order by a distributed sort, so a
    large series is not numbered in one task.
    """
    w = weighings(spark, base).filter(F.col("dataset_id") == dataset_id)
    detail = w.select(nfc_label(F.col("cat_name")).alias("label"), "obs_id", "mass")
    detail = global_position(detail, [F.col("label"), F.col("obs_id")]).select(
        "position", "label", F.round("mass", 1).alias("value"))
    summary = w.agg(F.count(F.lit(1)).alias("_n"), F.avg("mass").alias("_m"), F.stddev_samp("mass").alias("_s"))
    tail = summary.select(F.explode(F.array(
        F.struct((F.col("_n") + F.lit(1)).cast("long").alias("position"), F.lit("mean").alias("label"),
                 F.round("_m", 3).alias("value")),
        F.struct((F.col("_n") + F.lit(2)).cast("long").alias("position"), F.lit("sd").alias("label"),
                 F.round("_s", 3).alias("value")),
    )).alias("_r")).select("_r.*")
    return detail.unionByName(tail)


def effective_level(spark: SparkSession, base: str) -> DataFrame:
    """True coverage of the 1.96 interval per (series, colony): P(|T| < 1.96), T with n - 1 df."""
    stats = weighings(spark, base).groupBy(*SERIES_COLONY).agg(F.count(F.lit(1)).alias("n"))
    return stats.select(*SERIES_COLONY, F.col("n").cast("long"),
                        F.when(F.col("n") >= 2, t_central_prob(1.96, F.col("n") - F.lit(1))).alias("level"))


def _normal_pair(seed_words: F.Column, id_col: F.Column) -> tuple[F.Column, F.Column]:
    """Two independent uniforms in (0, 1) from (series seed, id), for Box-Muller."""
    h1 = F.xxhash64(seed_words, id_col, F.lit(1))
    h2 = F.xxhash64(seed_words, id_col, F.lit(2))
    two53 = float(2 ** 53)
    u1 = (F.shiftrightunsigned(h1, 11).cast("double") + F.lit(0.5)) / F.lit(two53)
    u2 = (F.shiftrightunsigned(h2, 11).cast("double") + F.lit(0.5)) / F.lit(two53)
    return u1, u2


def generate_series(catalog: DataFrame, seed: int = SYNTHETIC_SEED, chunk_rows: int = 1_000_000) -> DataFrame:
    """Expand each catalog row into 10^num_cats_order rows: id = 1..n and a Normal(true_mean, true_sd) mass.

    Rows are generated in chunks of at most ``chunk_rows`` ids, spread over
    the cluster before they are expanded, so a 10^7-row series is made by
    many tasks.  Each mass is a pure function of (seed, series, id).
    """
    spark = catalog.sparkSession
    cat = catalog.select("dataset_id", "table_name", "true_mean", "true_sd",
                         F.pow(F.lit(10), F.col("num_cats_order")).cast("long").alias("_n"))
    chunks = cat.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_n") - F.lit(1)) / F.lit(chunk_rows)).cast("long"))))
    n_tasks = max(8, spark.sparkContext.defaultParallelism * 2)
    chunks = chunks.repartition(n_tasks, "dataset_id", "_chunk")
    ids = chunks.withColumn("id", F.explode(F.sequence(
        F.col("_chunk") * F.lit(chunk_rows) + F.lit(1),
        F.least(F.col("_n"), (F.col("_chunk") + F.lit(1)) * F.lit(chunk_rows)))))
    u1, u2 = _normal_pair(F.lit(int(seed)) + F.col("dataset_id").cast("long"), F.col("id"))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return ids.select("dataset_id", "table_name", "id",
                      (F.col("true_mean") + F.col("true_sd") * z).alias("mass"))


def synthetic_tables(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Generate the catalog's series, write them partitioned by series, and summarise each."""
    folder = folder or work_dir(spark, "synthetic_tables")
    catalog = read_table(spark, base, "cat_datasets")
    generate_series(catalog).write.mode("overwrite").partitionBy("dataset_id").parquet(folder)
    back = spark.read.parquet(folder)
    out = back.groupBy("dataset_id", "table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.avg("mass").alias("mean"), F.stddev_samp("mass").alias("sd"))
    return out.select(F.col("dataset_id").cast("int"), "table_name", F.col("rows").cast("long"),
                      F.col("min_id").cast("long"), F.col("max_id").cast("long"), "mean", "sd")
