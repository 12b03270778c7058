"""CSV loading as the databases do it: declared types and required columns, or inferred types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_csv_typed(spark: SparkSession, path: str, schema: str, required: Sequence[str] = ()) -> DataFrame:
    """CSV files with a header, read with a declared schema; malformed lines fail the job.

    Columns in ``required`` must not be empty: a null there raises an error
    when the data is read, as a NOT NULL constraint would.  (The CSV reader
    itself does not enforce nullability.)
    """
    df = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    for c in required:
        df = df.withColumn(c, F.when(F.col(c).isNull(),
                                     F.raise_error(F.lit(f"null value in required column {c}")))
                           .otherwise(F.col(c)))
    return df


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header and types inferred from the data (one extra pass over the files)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
