"""A keyed results table kept as numbered Parquet versions, with an idempotent merge.

Without a transactional table format on the cluster, a merge is written as a
new version folder: the latest version is read, the new rows are unioned in,
the winner per key is kept, and the result becomes the next version.  Earlier
versions stay as they are, which is the backup before every change and makes
a rerun or a crash harmless: a version is only visible once it is complete,
because readers take the highest version folder that holds a ``_SUCCESS``
marker.  Append-only results tables work the same way with numbered batch
folders.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from bootlane.sources.masses import latest_per_key

_VERSION = re.compile(r"^v(\d{6,})$")


def _file_system(spark: SparkSession, path: str):
    """A Hadoop path and the file system to which Spark would write it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    p, fs = _file_system(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def rename_in(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename an entry of ``folder``; the new name can't lead out of the folder."""
    if "/" in new or new in ("", ".", ".."):
        raise ValueError(f"not a name for a file or folder: {new!r}")
    source, fs = _file_system(spark, f"{folder}/{old}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source.getParent(), new)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {source} to {new}")


def _complete(spark: SparkSession, folder: str) -> bool:
    return "_SUCCESS" in list_names(spark, folder)


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """Complete version numbers of the table, ascending."""
    out = []
    for name in list_names(spark, table_path):
        m = _VERSION.match(name)
        if m and _complete(spark, f"{table_path}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    vs = versions(spark, table_path)
    if not vs:
        return None
    return spark.read.parquet(f"{table_path}/v{vs[-1]:06d}")


def merge_latest(spark: SparkSession, table_path: str, updates: DataFrame, keys: list[str],
                 order: list[str]) -> DataFrame:
    """Merge ``updates`` into the table: per key, the row greatest by ``order`` wins.

    An update with an older ``order`` than the stored row changes nothing, so
    merging the same input twice leaves the table as it was.  Returns the
    merged table as read back from its new version.
    """
    current = read_latest(spark, table_path)
    merged = updates if current is None else current.unionByName(updates.select(*current.columns))
    winners = latest_per_key(merged, keys, order)
    vs = versions(spark, table_path)
    nxt = (vs[-1] + 1) if vs else 1
    target = f"{table_path}/v{nxt:06d}"
    winners.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


_BATCH = re.compile(r"^batch=(\d{6,})$")


def batches(spark: SparkSession, table_path: str) -> list[int]:
    """Complete batch numbers of an append-only results table, ascending."""
    out = []
    for name in list_names(spark, table_path):
        m = _BATCH.match(name)
        if m and _complete(spark, f"{table_path}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def read_results(spark: SparkSession, table_path: str, before_batch: int | None = None) -> DataFrame | None:
    """All complete batches of a results table, or only those before ``before_batch``.

    The state before any append stays readable, so every append has its own
    backup of what came before without copying it.
    """
    bs = [b for b in batches(spark, table_path) if before_batch is None or b < before_batch]
    if not bs:
        return None
    paths = [f"{table_path}/batch={b:06d}" for b in bs]
    return spark.read.option("basePath", table_path).parquet(*paths)


def append_results(spark: SparkSession, table_path: str, new_rows: DataFrame) -> int:
    """Append rows as a new batch folder; earlier batches are never rewritten.

    Returns the new batch number.
    """
    bs = batches(spark, table_path)
    nxt = (bs[-1] + 1) if bs else 1
    new_rows.write.mode("errorifexists").parquet(f"{table_path}/batch={nxt:06d}")
    return nxt
