"""Jobs from raw uploaded CSV lines to typed tables, per-series tables and intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import bootstrap_ci
from bootlane.session import work_dir, written
from bootlane.sources.catalog import SeriesNamespace, summarize_series_tables
from bootlane.sources.inference import inferred_columns
from bootlane.sources.tables import read_table
from bootlane.sources.uploads import file_summary, lenient_parse, quarantine_all, strict_parse
from bootlane.plans.weighings import REPLICATES, SEED

NAMESPACE = "cat_series"


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "mass_uploads"), read_table(spark, base, "cat_datasets")


def upload_parse_strict(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Strictly parsed upload rows, written as a typed table next to their quarantine, and read back."""
    folder = folder or work_dir(spark, "upload_parse_strict")
    uploads, catalog = _inputs(spark, base)
    good, bad = strict_parse(uploads, catalog)
    good.write.mode("errorifexists").parquet(f"{folder}/good")
    bad.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/good")


def upload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every uploaded line the strict parse rejects, with one reason each."""
    return quarantine_all(read_table(spark, base, "mass_uploads"))


def upload_parse_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded lines loaded with forgiving types: masses that do not parse are null."""
    uploads, catalog = _inputs(spark, base)
    return lenient_parse(uploads, catalog)


def upload_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accounting for every received file: copies, lines, good and rejected lines, mean good mass."""
    uploads, catalog = _inputs(spark, base)
    return file_summary(uploads, catalog)


def upload_infer_types(spark: SparkSession, base: str) -> DataFrame:
    """Inferred column types of every uploaded file, which show the files that do not load as numbers."""
    return inferred_columns(read_table(spark, base, "mass_uploads"))


def series_rows(spark: SparkSession, base: str) -> DataFrame:
    """Good upload rows with the name of their series' table."""
    uploads, catalog = _inputs(spark, base)
    good, _ = strict_parse(uploads, catalog)
    return good.join(catalog.select("dataset_id", "table_name"), "dataset_id")


def series_table_load(spark: SparkSession, base: str, namespace: SeriesNamespace | None = None) -> DataFrame:
    """Load each series' good upload rows into its own table in a namespace and summarise the tables.

    Tables stay in the ``namespace`` that a caller passes, who drops it when done
    with them. Without one, the job uses its own and drops it at the end.
    """
    own = namespace or SeriesNamespace(spark, NAMESPACE)
    try:
        summary = summarize_series_tables(spark, own.name, own.load(series_rows(spark, base)))
        return written(summary, "series_table_load")
    finally:
        if namespace is None:
            own.drop()


def namespace_drop(spark: SparkSession, base: str, namespace: SeriesNamespace | None = None) -> DataFrame:
    """Load the per-series tables, drop their namespace with everything in it, and report the removed tables."""
    namespace = namespace or SeriesNamespace(spark, NAMESPACE)
    try:
        namespace.load(series_rows(spark, base))
        held = summarize_series_tables(spark, namespace.name, namespace.tables()).select("table_name", "rows")
        return written(held, "namespace_drop")
    finally:
        namespace.drop()


def upload_interval(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the mean of strictly parsed upload masses with a Poisson percentile interval."""
    uploads, catalog = _inputs(spark, base)
    good, _ = strict_parse(uploads, catalog)
    ci = bootstrap_ci(good, "mass", ["file", "line_no"], ["dataset_id"], kind="poisson",
                      method="percentile", replicates=REPLICATES, seed=SEED)
    return ci.select("dataset_id", F.col("n").cast("long"), "estimate", "lo", "hi",
                     F.col("valid_replicates").cast("int"))
