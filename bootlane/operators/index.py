"""Dense 0-based row numbers within groups, without a single-partition sort.

A global ``row_number()`` over a whole group puts the group in one task.  Here
each group's key range is cut into buckets of about ``bucket_rows`` rows, the
rows are numbered within their (group, bucket), and each bucket adds the
count of all earlier buckets of its group.  Only the small table of bucket
counts is scanned in key order.  The numbers do not depend on the bucket
boundaries, on row order or on partitioning: they are the exact ranks.

``global_position`` numbers rows in any total order (strings included) from a
range-partitioned sort and per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bootlane.operators.groups import as_list, join_on_groups
from bootlane.session import checkpoint_root

DEFAULT_BUCKET_ROWS = 50000


def dense_index(df: DataFrame, key: str, by: Sequence[str] = (), out: str = "idx",
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the 0-based rank of each row by the numeric ``key`` within its group.

    Keys must be unique within a group.
    """
    by = as_list(by)
    k = F.col(key).cast("double")
    spans = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min(k).alias("_kmin"), F.max(k).alias("_kmax")) \
        if by else df.agg(F.count(F.lit(1)).alias("_n"), F.min(k).alias("_kmin"), F.max(k).alias("_kmax"))
    spans = spans.withColumn(
        "_width",
        F.greatest(F.lit(1.0), (F.col("_kmax") - F.col("_kmin") + F.lit(1.0))
                   * F.lit(float(bucket_rows)) / F.greatest(F.col("_n").cast("double"), F.lit(1.0))),
    )
    rows = join_on_groups(df, spans.select(*by, "_kmin", "_width"), by)
    rows = rows.withColumn("_bucket", F.floor((k - F.col("_kmin")) / F.col("_width")).cast("long")) \
        .drop("_kmin", "_width")
    counts = rows.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by).orderBy("_bucket") if by else Window.orderBy("_bucket")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_cnt")
    rows = join_on_groups(rows, offsets, by + ["_bucket"])
    within = Window.partitionBy(*by, "_bucket").orderBy(F.col(key))
    return (rows.withColumn(out, (F.col("_offset") + F.row_number().over(within) - F.lit(1)).cast("long"))
            .drop("_bucket", "_offset"))


def global_position(df: DataFrame, order: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the order of ``order``.

    The order must be total (break ties with a unique key).  Rows are sorted
    by a range-partitioned sort, so every task sorts one slice of the order;
    each row records its partition and its place in that partition.  The
    sorted table is checkpointed under the shared checkpoint folder, which
    fixes those numbers even if a task is retried, and each partition adds
    the row count of all earlier partitions.  Only that count table, one row
    per partition, is scanned in order.
    """
    checkpoint_root(df.sparkSession)
    placed = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0).cast("long")).alias("_off"))
    # One row per partition of the sort: bounded by the partition count, not the data.
    joined = placed.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return joined.withColumn(out, (F.col("_off") + local + F.lit(1)).cast("long")).drop("_pid", "_mid", "_off")
