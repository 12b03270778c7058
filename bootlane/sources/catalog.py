"""Per-series tables in a catalog namespace, loaded from one partitioned write.

The rows of all series are written once, partitioned by table name; each
series table is then an external table over its own partition folder.  A
reload writes a new folder and points the tables at it, so replacing a table
never deletes data that a reader may still be scanning, and running the load
twice gives the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlane.operators.groups import join_on_groups
from bootlane.session import remove_work_dir, work_dir

#: Rows of a series that one task writes, about.
TASK_ROWS = 1_000_000


def dealt_by_series(rows: DataFrame, series: str) -> DataFrame:
    """Deal rows to tasks by the column ``series``; the more rows a series has, the more tasks share it."""
    counts = rows.groupBy(series).agg(F.count(F.lit(1)).alias("_rows"))
    bucket = F.pmod(F.xxhash64(*rows.columns), F.ceil(F.col("_rows") / F.lit(TASK_ROWS)))
    return join_on_groups(rows, counts, [series]).withColumn("_bucket", bucket).repartition(series, "_bucket").select(rows.columns)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the namespace and every table in it (the data folders stay)."""
    spark.sql(f"DROP NAMESPACE IF EXISTS `{namespace}` CASCADE")


def load_series_tables(spark: SparkSession, rows: DataFrame, folder: str, namespace: str) -> list[str]:
    """Write ``rows`` (``table_name, id, mass``) once and expose one table per table name.

    Returns the table names loaded.  The list of names is the set of series
    with rows, at most the size of the series catalog.
    """
    ensure_namespace(spark, namespace)
    dealt_by_series(rows.select("table_name", "id", "mass"), "table_name").write.mode("errorifexists") \
        .partitionBy("table_name").parquet(folder)
    names = [r["table_name"] for r in spark.read.parquet(folder).select("table_name").distinct().collect()]
    for name in sorted(names):
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.sql(f"CREATE TABLE `{namespace}`.`{name}` (id BIGINT, mass DOUBLE) USING parquet "
                  f"LOCATION '{folder}/table_name={name}'")
    return sorted(names)


def summarize_series_tables(spark: SparkSession, namespace: str, names: list[str]) -> DataFrame:
    """Rows, distinct ids, mean and SD of mass for each loaded table, in one job."""
    parts = [spark.table(f"`{namespace}`.`{n}`").withColumn("table_name", F.lit(n)) for n in names]
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint, distinct_ids bigint, "
                                         "mean_mass double, sd_mass double")
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    out = allrows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"),
        F.avg("mass").alias("mean_mass"), F.stddev_samp("mass").alias("sd_mass"))
    return out.select("table_name", F.col("rows").cast("long"), F.col("distinct_ids").cast("long"),
                      "mean_mass", "sd_mass")


class SeriesNamespace:
    """A namespace of per-series tables for the time of one job: loaded, read and dropped with its data.

    The namespace gets a name of its own, so dropping it can't take tables that others made.
    """

    def __init__(self, spark: SparkSession, prefix: str = "series"):
        self.spark = spark
        self.name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        self._folders: list[str] = []

    def load(self, rows: DataFrame) -> list[str]:
        """Load ``rows`` (``table_name, id, mass``), each series replacing its table; returns the tables' names."""
        self._folders.append(work_dir(self.spark, "series_tables"))
        return load_series_tables(self.spark, rows, self._folders[-1], self.name)

    def tables(self) -> list[str]:
        """Names of the tables that the namespace holds now; none if it does not exist."""
        if not self.spark.catalog.databaseExists(self.name):
            return []
        return sorted(t.name for t in self.spark.catalog.listTables(self.name) if not t.isTemporary)

    def drop(self) -> None:
        """Drop the namespace, its tables and their stored data. Nothing happens where there is none."""
        drop_namespace(self.spark, self.name)
        while self._folders:
            remove_work_dir(self.spark, self._folders.pop())
