"""Normal and Student t distribution functions, as plan-time values and as Columns.

Spark SQL has no normal CDF, normal quantile or t distribution.  Where the
argument is fixed when the plan is built (a confidence level), the value is
computed here in Python and passed as a literal.  Where it differs by group
(a BCa bias correction, a t quantile for each group's size), it is a Column:

* ``norm_cdf``, ``norm_ppf``: the exact standard-library functions in an
  Arrow-batched pandas UDF.  They are only applied to tables with one row per
  group, never to data rows.
* ``t_quantile``: a literal table for small degrees of freedom, worked out in
  Python from the exact finite series of the t distribution, and the
  four-term Cornish-Fisher expansion (Abramowitz & Stegun 26.7.5) above it.
* ``t_central_prob``: P(|T| <= t) from the exact finite series
  (Abramowitz & Stegun 26.7.3-4) for moderate degrees of freedom, and the
  first-order expansion in 1/df above that, again in a pandas UDF over one
  row per group.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STD = NormalDist()
_SQRT_2PI = math.sqrt(2.0 * math.pi)

# Degrees of freedom up to which t quantiles come from a table built at plan time.
T_TABLE_MAX_DF = 200
# Degrees of freedom up to which P(|T| <= t) is summed exactly.
T_SERIES_MAX_DF = 100000


# ---------------------------------------------------------------- Python side

def py_norm_ppf(p: float) -> float:
    return _STD.inv_cdf(p)


def py_norm_cdf(x: float) -> float:
    return _STD.cdf(x)


def py_t_central_prob(t: float, df: int) -> float:
    """P(|T| <= t) for Student's t with integer df, by the exact finite series."""
    if df < 1:
        raise ValueError("df must be at least 1")
    t = abs(t)
    theta = math.atan(t / math.sqrt(df))
    if df == 1:
        return 2.0 * theta / math.pi
    c2 = math.cos(theta) ** 2
    s = math.sin(theta)
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for j in range(1, df // 2):
            term *= c2 * (2 * j - 1) / (2 * j)
            total += term
        return s * total
    term, total = 1.0, 1.0
    for j in range(1, (df - 1) // 2):
        term *= c2 * (2 * j) / (2 * j + 1)
        total += term
    return 2.0 / math.pi * (theta + s * math.cos(theta) * total)


def py_t_cdf(t: float, df: int) -> float:
    a = py_t_central_prob(t, df)
    return 0.5 + 0.5 * a if t >= 0 else 0.5 - 0.5 * a


def _cornish_fisher(z: float, df: float) -> float:
    z2 = z * z
    g1 = (z2 + 1.0) * z / 4.0
    g2 = ((5.0 * z2 + 16.0) * z2 + 3.0) * z / 96.0
    g3 = (((3.0 * z2 + 19.0) * z2 + 17.0) * z2 - 15.0) * z / 384.0
    g4 = ((((79.0 * z2 + 776.0) * z2 + 1482.0) * z2 - 1920.0) * z2 - 945.0) * z / 92160.0
    return z + g1 / df + g2 / df ** 2 + g3 / df ** 3 + g4 / df ** 4


def py_t_ppf(p: float, df: int) -> float:
    """Quantile of Student's t with integer df, by bisection on the exact CDF."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    if p == 0.5:
        return 0.0
    if df > T_TABLE_MAX_DF:
        return _cornish_fisher(py_norm_ppf(p), df)
    target = abs(p - 0.5) * 2.0
    lo, hi = 0.0, 1.0
    while py_t_central_prob(hi, df) < target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if py_t_central_prob(mid, df) < target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    q = 0.5 * (lo + hi)
    return q if p > 0.5 else -q


# ---------------------------------------------------------------- Column side

def norm_pdf(x: Column) -> Column:
    return F.exp(-(x * x) / F.lit(2.0)) / F.lit(_SQRT_2PI)


def _cdf_values(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or math.isnan(v) else _STD.cdf(v)).astype("float64")


def _ppf_values(p: pd.Series) -> pd.Series:
    return p.map(lambda v: _STD.inv_cdf(v) if v is not None and 0.0 < v < 1.0 else None).astype("float64")


def norm_cdf(x: Column) -> Column:
    """Standard normal CDF of a double Column.

    Meant for tables with one row per group (BCa levels), where a vectorised
    Python call over the exact standard-library function is cheaper than any
    long Spark expression.
    """
    return F.pandas_udf(_cdf_values, T.DoubleType())(x.cast("double"))


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile of a probability Column; null outside (0, 1).

    For tables with one row per group, as ``norm_cdf``.
    """
    return F.pandas_udf(_ppf_values, T.DoubleType())(p.cast("double"))


def t_ppf_table(p: float, max_df: int = T_TABLE_MAX_DF) -> list[float]:
    """t quantiles at probability p for df = 1 .. max_df, computed in Python."""
    return [py_t_ppf(p, df) for df in range(1, max_df + 1)]


def t_quantile(p: float, df: Column) -> Column:
    """Quantile of Student's t at a fixed probability p for a Column of degrees of freedom.

    Null where df < 1.
    """
    table = F.array(*[F.lit(v) for v in t_ppf_table(p)])
    z = py_norm_ppf(p)
    d = df.cast("double")
    z2 = z * z
    g1 = (z2 + 1.0) * z / 4.0
    g2 = ((5.0 * z2 + 16.0) * z2 + 3.0) * z / 96.0
    g3 = (((3.0 * z2 + 19.0) * z2 + 17.0) * z2 - 15.0) * z / 384.0
    g4 = ((((79.0 * z2 + 776.0) * z2 + 1482.0) * z2 - 1920.0) * z2 - 945.0) * z / 92160.0
    expansion = (F.lit(z) + F.lit(g1) / d + F.lit(g2) / (d * d) + F.lit(g3) / (d * d * d)
                 + F.lit(g4) / (d * d * d * d))
    return (F.when(df < F.lit(1), F.lit(None).cast("double"))
            .when(df <= F.lit(T_TABLE_MAX_DF), F.element_at(table, df.cast("int")))
            .otherwise(expansion))


def _t_central_prob_any(t: float, df: int) -> float:
    if df <= T_SERIES_MAX_DF:
        return py_t_central_prob(t, df)
    phi = math.exp(-t * t / 2.0) / _SQRT_2PI
    return 2.0 * py_norm_cdf(t) - 1.0 - 2.0 * phi * (t ** 3 + t) / (4.0 * df)


def t_central_prob(t: float, df: Column) -> Column:
    """P(|T| <= t) for Student's t at a fixed t and a Column of integer df.

    Exact finite series up to ``T_SERIES_MAX_DF``; beyond it the first-order
    expansion P = (2 Phi(t) - 1) - 2 phi(t) (t^3 + t) / (4 df), whose error
    there is about 0.1 / df^2, below 1e-11.  Null where df < 1.  For tables
    with one row per group.
    """
    t = abs(float(t))

    def central(d: pd.Series) -> pd.Series:
        return d.map(lambda v: None if v is None or pd.isna(v) or v < 1
                     else _t_central_prob_any(t, int(v))).astype("float64")

    return F.pandas_udf(central, T.DoubleType())(df.cast("long"))


def _ppf_pairs(p1: pd.Series, p2: pd.Series) -> pd.Series:
    def one(a, b):
        return [_STD.inv_cdf(a) if a is not None and 0.0 < a < 1.0 else None,
                _STD.inv_cdf(b) if b is not None and 0.0 < b < 1.0 else None]
    return pd.Series([one(a, b) for a, b in zip(p1, p2)])


def norm_ppf_pair(p1: Column, p2: Column) -> Column:
    """Normal quantiles of two probability Columns as one 2-element array (one row per group)."""
    udf = F.pandas_udf(_ppf_pairs, T.ArrayType(T.DoubleType()))
    return udf(p1.cast("double"), p2.cast("double"))
