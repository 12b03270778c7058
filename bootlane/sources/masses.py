"""Weighings: the current version of each observation, and the rows fit for interval jobs.

The weighing table is appended to by loaders: an observation can arrive more
than once, as an exact copy or as a later correction.  The *current* version
of an observation is its row with the latest ``loaded_at``.  Every interval
job reads current weighings with a usable mass (not null, not NaN); the
others are set aside by ``null_quarantine`` so that together they account
for every current weighing exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHING_COLUMNS = ["obs_id", "dataset_id", "cat_name", "colony", "mass", "measured_at", "loaded_at"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order``, then by all other columns.

    A single shuffle on the keys with a partial aggregate on each task, so
    repeated keys are collapsed before they cross the network.  The whole row
    is compared, which makes the choice deterministic even when two
    different rows tie on ``order``.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def current_weighings(masses: DataFrame) -> DataFrame:
    """One row per ``obs_id``: the latest-loaded version, all columns unchanged."""
    return latest_per_key(masses.select(*WEIGHING_COLUMNS), ["obs_id"], ["loaded_at"])


def usable(current: DataFrame, value: str = "mass") -> DataFrame:
    """Rows whose measure is neither null nor NaN."""
    return current.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def null_quarantine(current: DataFrame, value: str = "mass") -> DataFrame:
    """Rows whose measure is null or NaN, with ``reason`` 'null' or 'nan'."""
    bad = current.filter(F.col(value).isNull() | F.isnan(F.col(value)))
    return bad.withColumn("reason", F.when(F.col(value).isNull(), F.lit("null")).otherwise(F.lit("nan")))
