"""Helpers shared by the operators: stored intermediate tables, connected components, free column names."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlane.llm.unions import Unions
from bootlane.session import work_dir

#: White space of the word and line rules: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that Python workers get at a time, where the session doesn't set it.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Edges that a task contracts at a time.
PIECE_EDGES = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    Cuts the lineage, so lost executors recompute only what came after, and
    gives Spark the table's size for its choice of joins.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_little_text(spark: SparkSession) -> None:
    """Let this session's Python functions get a few MB of text at a time, unless it sets another limit.

    Spark's default is 64 MB, of which the executor and each of its Python workers hold several copies.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def word_count(text):
    """Number of words in a text column; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def contracted(edges: DataFrame) -> DataFrame:
    """As few edges as join the same ids within each piece of ``edges`` that a task reads, without a shuffle.

    In each piece of bounded size every id keeps one edge (``a``), to the smallest one (``b``) that it reaches there.
    """

    def stars(parts: list[pd.DataFrame]) -> pd.DataFrame:
        ids, ends = np.unique(pd.concat(parts)[["a", "b"]].to_numpy(np.int64), return_inverse=True)
        links = Unions(len(ids))
        links.link(ends.reshape(-1, 2).tolist())
        roots = np.array(links.roots(), np.int64)
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= PIECE_EDGES:
                yield stars(held)
                held, n = [], 0
        if n:
            yield stars(held)

    return edges.select("a", "b").mapInPandas(merge, "a long, b long")


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from every id in ``edges`` (columns ``a``, ``b``, longs).

    Returns ``(id, component)`` for every id that has an edge to another one.
    Repeats three steps until every group is a star around its smallest id: tasks contract the edges that they
    read, then every id hands its smallest neighbour to its larger neighbours, then every id links its smaller
    neighbours to the smallest of them. All keep groups intact, and few rounds do even for long chains. The last two
    are a pre-aggregated minimum and a join whose sides are both dealt by key, so Spark can split the join of an id
    with very many neighbours.
    """
    now = stored(contracted(edges), name)
    while True:
        now = stored(contracted(now), name)
        ends = now.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            now.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        nearest = ends.groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most"))
        nearest = stored(nearest.withColumn("m", F.least("u", "least")), name)
        # Stars are left once no id has two neighbours of which one is smaller.
        if not nearest.where("least < u and least < most").limit(1).count():
            return nearest.select(F.col("u").alias("id"), F.col("m").alias("component"))
        large = stored(now.join(nearest, F.col("b") == F.col("u")).select("a", F.col("m").alias("b")), name)
        smallest = stored(large.groupBy("a").agg(F.min("b").alias("m")), name)
        now = stored(
            large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))),
            name,
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content, from any file system that Spark can open (plain paths: this machine's)."""
    if re.match(r"^[a-z0-9+.-]+:", path):
        return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    with open(path, "rb") as f:
        return f.read()
