"""Seeded random draws that are pure functions of (seed, row key, replicate).

A draw never depends on partitioning, row order or retries: the same row of
the same table gets the same weight in replicate ``b`` on any cluster, and a
lost task recomputes exactly what it produced before.  This is what makes a
bootstrap job safe to rerun and comparable between runs.

The recipe hashes each row once (MD5 of ``"<seed>:<key>"``) into two 32-bit
words ``a`` and ``c``, and then mixes ``(a, c, b)`` with integer arithmetic for
every replicate.  All intermediate products stay below 2**63, so the
expressions are safe under ANSI overflow checks and stay inside whole-stage
codegen.  The per-replicate part is a handful of integer operations, which
keeps the n * B fan-out cheap.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK32 = 4294967295
TWO32 = 4294967296.0
# Golden-ratio increment and 32-bit mixing multiplier of the per-draw mixer.
STEP = 2654435769
MIX = 73244475

# Poisson(1) weights are capped here; P(weight > 15) is below 1e-13.
MAX_WEIGHT = 15


def key_string(key_cols: Sequence[str | Column]) -> Column:
    """One string per row that identifies it; parts are length-prefixed.

    A single key column is rendered as-is, so that integer keys hash as their
    decimal text.  Composite keys prefix each part with its length so that
    ("ab", "c") and ("a", "bc") stay distinct.  A null part renders as the
    empty string with length -1.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    if len(cols) == 1:
        return F.coalesce(cols[0].cast("string"), F.lit(""))
    parts = []
    for c in cols:
        s = c.cast("string")
        parts.append(F.coalesce(F.length(s), F.lit(-1)).cast("string"))
        parts.append(F.lit(":"))
        parts.append(F.coalesce(s, F.lit("")))
        parts.append(F.lit("|"))
    return F.concat(*parts)


def row_hash_columns(key: Column, seed: int) -> tuple[Column, Column]:
    """The two 32-bit row words ``(a, c)`` derived from MD5 of ``"<seed>:<key>"``."""
    h = F.md5(F.concat(F.lit(f"{int(seed)}:"), key))
    a = F.conv(F.substring(h, 1, 8), 16, 10).cast("long")
    c = F.conv(F.substring(h, 9, 8), 16, 10).cast("long")
    return a, c


def with_uniform(df: DataFrame, a: str, c: str, b: str, out: str = "_u") -> DataFrame:
    """Add column ``out``: the uniform draw in (0, 1) for row words (a, c) and replicate b.

    Each mixing step is its own projection, so every intermediate value is
    computed once per draw.  Written as one nested expression, each step would
    be inlined twice into the next and the whole chain once per branch of the
    weight's CASE, which makes the generated code too large to compile well.
    """
    x = "_mx"
    mask = F.lit(MASK32)
    df = df.withColumn(x, (F.col(a) + F.col(b).cast("long") * F.lit(STEP)).bitwiseAND(mask))
    df = df.withColumn(x, ((F.col(x).bitwiseXOR(F.shiftright(F.col(x), 16)) * F.lit(MIX)).bitwiseAND(mask))
                       .bitwiseXOR(F.col(c)))
    df = df.withColumn(x, (F.col(x).bitwiseXOR(F.shiftright(F.col(x), 16)) * F.lit(MIX)).bitwiseAND(mask))
    df = df.withColumn(out, (F.col(x).bitwiseXOR(F.shiftright(F.col(x), 16)) + F.lit(0.5)) / F.lit(TWO32))
    return df.drop(x)


def poisson1_cdf(max_k: int = MAX_WEIGHT) -> list[float]:
    """Cumulative probabilities P(X <= k) of Poisson(1) for k = 0 .. max_k - 1."""
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(max_k):
        if k > 0:
            term /= k
        total += term
        out.append(total)
    return out


def poisson_weight(u: Column) -> Column:
    """Poisson(1) weight by inverse CDF: the smallest k with u < P(X <= k), else 15.

    The thresholds ascend, so most draws stop after two or three comparisons.
    """
    expr = None
    for k, p in enumerate(poisson1_cdf()):
        expr = F.when(u < F.lit(p), F.lit(k)) if expr is None else expr.when(u < F.lit(p), F.lit(k))
    return expr.otherwise(F.lit(MAX_WEIGHT))


def uniform_index(u: Column, n: Column) -> Column:
    """Index floor(u * n) in 0 .. n - 1, for a classic draw with replacement."""
    return F.least(F.floor(u * n.cast("double")).cast("long"), n.cast("long") - F.lit(1))


# Python twins of the column expressions, for tests and for small plan-time use.

def py_row_words(seed: int, key: str) -> tuple[int, int]:
    import hashlib

    h = hashlib.md5(f"{int(seed)}:{key}".encode()).hexdigest()
    return int(h[0:8], 16), int(h[8:16], 16)


def py_mixed_bits(a: int, c: int, b: int) -> int:
    x = (a + b * STEP) & MASK32
    x = (((x ^ (x >> 16)) * MIX) & MASK32) ^ c
    x = ((x ^ (x >> 16)) * MIX) & MASK32
    return x ^ (x >> 16)


def py_uniform(a: int, c: int, b: int) -> float:
    return (py_mixed_bits(a, c, b) + 0.5) / TWO32


def py_poisson_weight(u: float) -> int:
    for k, p in enumerate(poisson1_cdf()):
        if u < p:
            return k
    return MAX_WEIGHT
