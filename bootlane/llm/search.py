"""Exact top-k search by inner product, dimension block by dimension block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions added between two prunings.
DIMENSION_BLOCK = 8
#: Vectors and queries that meet in one task.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 1_024


def best_of_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` vectors with the largest inner product with ``query``, ties to the smaller id.

    ``columns`` holds the vectors by dimension, ``rest[b]`` each vector's length
    over the dimensions from block ``b`` on. After every block, what a vector
    can still gain or lose is at most the product of both remaining lengths;
    vectors whose best case is below the ``k``-th best worst case are dropped,
    the others are moved together.
    """
    alive, score = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for b, start in enumerate(range(0, len(query), DIMENSION_BLOCK)):
        for d in range(start, min(start + DIMENSION_BLOCK, len(query))):
            score += query[d] * (columns[d] if len(alive) == len(ids) else columns[d][alive])
        left = np.sqrt((query[start + DIMENSION_BLOCK:].astype(float) ** 2).sum())
        if len(alive) > k and left:
            swing = rest[b + 1][alive] * (left * (1 + 1e-9)) + 1
            floor = np.partition(score - swing, len(alive) - k)[len(alive) - k]
            keep = np.flatnonzero(score + swing >= floor)
            alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: float = 1024.0,
) -> DataFrame:
    """Each query's ``k`` best other rows of ``vectors`` by the inner product of ``floor(scale * component)``.

    Returns ``query_id, rank, vec_id, score``: rank from 1, ties to the smaller
    id, all other rows if they are fewer than ``k``. Exact. Vectors that are
    null, empty or hold null or non-finite components take no part; missing
    components of a shorter vector count as 0. Repeated ids among the queries
    count once. Scores must fit 64 bits. Both sides meet in blocks of bounded
    size, and each block hands on ``k`` rows for a query at most.
    """
    usable = f"size({vector_col}) > 0 and forall({vector_col}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    whole = lambda df: df.where(f"{id_col} is not null").where(usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
    )
    rows, asked = whole(vectors), whole(queries).dropDuplicates(["id"])
    n_rows, n_asked = (max(1, df.count()) for df in (vectors, queries))
    row_blocks = max(-(-n_rows // VECTORS_PER_BLOCK), min(vectors.sparkSession.sparkContext.defaultParallelism, n_rows // 1_024 + 1))
    query_blocks = -(-n_asked // QUERIES_PER_BLOCK)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    spread = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    left = rows.select("id", "v", spread(row_blocks, "part"), every(query_blocks, "ask"))
    right = asked.select("id", "v", every(row_blocks, "part"), spread(query_blocks, "ask"))

    def search(_: tuple, own: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        if len(own) and len(ask):
            wide = max(own["v"].map(len).max(), ask["v"].map(len).max())
            matrix = np.zeros((wide, len(own)), np.int64)
            for i, v in enumerate(own["v"]):
                matrix[:len(v), i] = v
            squares = np.cumsum(matrix[::-1].astype(float) ** 2, axis=0)[::-1]
            rest = np.sqrt(np.vstack([squares[::DIMENSION_BLOCK], np.zeros((1, len(own)))]))
            ids = own["id"].to_numpy()
            for query, v in zip(ask["id"], ask["v"]):
                padded = np.zeros(wide, np.int64)
                padded[:len(v)] = v
                best, scores = best_of_block(padded, matrix, rest, ids, k + int((ids == query).sum()))
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = left.groupBy("part", "ask").cogroup(right.groupBy("part", "ask")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.where("vec_id <> query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
