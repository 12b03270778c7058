"""Replay-safe per-batch folders for ``foreachBatch`` sinks.

A micro-batch may run again after a failure.  Each batch writes its output
to ``<root>/batch=<id>-<attempt>``; an attempt counts once it holds a
``_SUCCESS`` marker, and for every batch id only its first complete attempt
is read.  A replayed batch therefore finds its earlier output and skips the
write, and a half-written attempt is simply ignored, so nothing is lost or
counted twice and nothing has to be deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from bootlane.sources.versioned import _complete, list_names

_ATTEMPT = re.compile(r"^batch=(\d{12})-([0-9a-f]{12})$")


def complete_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of its first complete attempt."""
    out: dict[int, str] = {}
    for name in sorted(list_names(spark, root)):
        m = _ATTEMPT.match(name)
        if not m:
            continue
        bid = int(m.group(1))
        if bid not in out and _complete(spark, f"{root}/{name}"):
            out[bid] = f"{root}/{name}"
    return out


def has_batch(spark: SparkSession, root: str, batch_id: int) -> bool:
    return batch_id in complete_attempts(spark, root)


def write_batch(df: DataFrame, root: str, batch_id: int, *partition: str) -> None:
    """Write one batch's rows, in folders by ``partition``, unless a complete attempt for the batch exists."""
    spark = df.sparkSession
    if has_batch(spark, root, batch_id):
        return
    df.write.mode("errorifexists").partitionBy(*partition).parquet(f"{root}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}")


def read_batches(spark: SparkSession, root: str, schema: str, first: int = 0) -> DataFrame:
    """All complete batches from number ``first`` on (one attempt each), or an empty frame of ``schema``."""
    folders = [f for number, f in sorted(complete_attempts(spark, root).items()) if number >= first]
    empty = spark.createDataFrame([], schema)
    if not folders:
        return empty
    return spark.read.option("basePath", root).schema(schema).parquet(*folders).select(empty.columns)
