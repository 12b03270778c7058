"""Reading the input tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


def scan_namespace_table(spark: SparkSession, table: str, namespace: str | None = None) -> DataFrame:
    """A catalog table, optionally inside a namespace (``namespace.table``)."""
    return spark.table(f"{namespace}.{table}" if namespace else table)
