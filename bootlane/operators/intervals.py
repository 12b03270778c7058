"""Confidence intervals from replicate sums, and the classical z, t and 1.96 intervals.

All bootstrap methods read one table of replicate sums, so asking for several
methods costs one fan-out.  Per group, the valid replicate means (and
studentized pivots) are gathered into one sorted array of at most B values,
and every quantile is an expression on that array.  This is what lets the
quantile level differ by group, as BCa and the order-statistic rule need.

Quantile rules:

* ``linear``: interpolation at rank 1 + p (V - 1) of V values.
* ``order``: rank (V + 1) p with interpolation on the normal quantile scale
  between neighbouring order statistics, clamped to the extremes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlane.functions.distributions import norm_cdf, norm_ppf, norm_ppf_pair, py_norm_ppf, t_quantile
from bootlane.operators.groups import as_list, clean_measure, join_on_groups
from bootlane.operators.vectors import Totals

BOOTSTRAP_METHODS = ("percentile", "basic", "student", "bca")
CLASSIC_METHODS = ("z", "t", "1.96")
ALL_METHODS = ("basic", "percentile", "student", "bca", "z", "t", "1.96")
SUMMARY_COLUMNS = ("n long, m double, s double, _constant boolean, _mb array<double>, _tb array<double>, _below long, "
                   "mb_min double, mb_max double, _V int, _Vt int")
#: What ``skewed_summary`` adds, and the pairs of totals that it needs.
SKEW_COLUMNS = "_sd2 double, _sd3 double"
SKEW_PAIRS = ((0, 0), (0, 0, 0))
# Relative size below which a replicate variance counts as zero (rounding noise).
ZERO_VARIANCE = 1e-12


def check_level(level: float) -> None:
    if not 0.0 < float(level) < 1.0:
        raise ValueError(f"level must lie in (0, 1), got {level!r}")


def check_replicates(replicates: int) -> None:
    if int(replicates) < 2:
        raise ValueError(f"at least 2 replicates are needed, got {replicates!r}")


def replicate_moments(sums: DataFrame, stats: DataFrame, by: Sequence[str], kind: str) -> DataFrame:
    """Per group and replicate: size, mean m_b, SD s_b and the pivot t_b.

    Poisson replicates divide the variance by their total weight W; classic
    replicates by n - 1.  A replicate of weight 0 has a null mean.  A
    replicate variance within rounding noise of zero counts as zero, and its
    pivot is null.
    """
    by = as_list(by)
    j = join_on_groups(sums, stats.select(*by, "n", "m", "s"), by)
    W = F.col("W").cast("double")
    mean_d = F.try_divide(F.col("S1"), W)
    raw = F.try_divide(F.col("S2"), W)
    var = raw - mean_d * mean_d
    if kind == "pure":
        var = F.when(F.col("n") > F.lit(1), var * F.col("n") / (F.col("n") - F.lit(1)))
    var = F.when(var <= F.lit(ZERO_VARIANCE) * raw, F.lit(0.0)).otherwise(var)
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    return j.select(
        *by, "b", "n", "m", "s",
        F.col("W").alias("size"),
        F.when(W > 0, F.col("m") + mean_d).alias("m_b"),
        F.when(W > 0, sd).alias("s_b"),
        F.when((W > 0) & (sd > 0), mean_d / sd).alias("t_b"),
    )


def summarize_replicates(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: sorted replicate means and pivots, their counts, extremes and the share below m.

    Each group sends at most B rows to one task; B is bounded, the data is not.
    """
    by = as_list(by)
    aggs = [
        F.sort_array(F.collect_list("m_b")).alias("_mb"),
        F.sort_array(F.collect_list("t_b")).alias("_tb"),
        F.count_if(F.col("m_b") < F.col("m")).alias("_below"),
        F.min("m_b").alias("mb_min"),
        F.max("m_b").alias("mb_max"),
    ]
    if by:
        out = moments.groupBy(*by).agg(*aggs)
    else:
        out = moments.agg(*aggs)
    return (out.withColumn("_V", F.size("_mb").cast("int"))
            .withColumn("_Vt", F.size("_tb").cast("int")))


def linear_quantile(arr: Column, size: Column, p) -> Column:
    """Linear quantile at rank 1 + p (V - 1) of a sorted array of V values."""
    pc = p if isinstance(p, Column) else F.lit(float(p))
    h = (size.cast("double") - F.lit(1.0)) * pc
    k = F.floor(h).cast("int")
    frac = h - k.cast("double")
    lo_v = F.try_element_at(arr, k + F.lit(1))
    hi_v = F.try_element_at(arr, F.least(k + F.lit(2), size))
    return F.when(size > F.lit(0), lo_v + frac * (hi_v - lo_v))


def vector_bounds(replicates: Column, level: float = 0.95) -> tuple[Column, Column]:
    """Percentile bounds of an array of replicate statistics; undefined ones are null and left out."""
    check_level(level)
    valid = F.array_sort(F.array_compact(replicates))
    return tuple(linear_quantile(valid, F.size(valid), p) for p in ((1 - level) / 2, (1 + level) / 2))


def order_quantile(arr: Column, size: Column, p: float) -> Column:
    """Quantile by the (V + 1) p order-statistic rule, interpolated on the normal scale."""
    v1 = size.cast("double") + F.lit(1.0)
    k = F.floor(v1 * F.lit(float(p))).cast("int")
    zp = F.lit(py_norm_ppf(float(p)))
    # Both neighbouring normal quantiles come from one call on a 2-element array.
    zz = norm_ppf_pair(k.cast("double") / v1, (k + F.lit(1)).cast("double") / v1)
    zk, zk1 = zz.getItem(0), zz.getItem(1)
    r = (zp - zk) / (zk1 - zk)
    vk = F.try_element_at(arr, F.greatest(k, F.lit(1)))
    vk1 = F.try_element_at(arr, F.least(k + F.lit(1), size))
    return (F.when(size <= F.lit(0), F.lit(None).cast("double"))
            .when(k < F.lit(1), F.try_element_at(arr, F.lit(1)))
            .when(k >= size, F.try_element_at(arr, size))
            .otherwise(vk + r * (vk1 - vk)))


def _quantile(rule: str):
    if rule == "linear":
        return lambda arr, size, p: linear_quantile(arr, size, p)
    if rule == "order":
        return lambda arr, size, p: order_quantile(arr, size, p)
    raise ValueError(f"unknown quantile rule {rule!r}; use 'linear' or 'order'")


def centred_moments(df: DataFrame, value: str | Column, by: Sequence[str]) -> DataFrame:
    """Per group: sums of the squares and cubes of x - m, for the BCa acceleration.

    They come from Spark's variance and skewness, which merge centred moments of parts of a group.
    """
    by = as_list(by)
    spread = F.var_pop("_x") * F.count("_x")
    cubes = F.when(spread > 0, F.skewness("_x") * F.pow(spread, 1.5) / F.sqrt(F.count("_x"))).otherwise(0.0)
    clean = clean_measure(df, value, by)
    aggs = [spread.alias("_sd2"), cubes.alias("_sd3")]
    return clean.groupBy(*by).agg(*aggs) if by else clean.agg(*aggs)


def group_summary(totals: Totals) -> tuple:
    """What intervals need of a group's replicates: a value for each of ``SUMMARY_COLUMNS``.

    Replicate means and pivots are as in ``replicate_moments``.
    """
    m = totals.mean()[0]
    w, s1, s2 = totals.at(np.array([m])).sums[:3]
    n = round(w[0])
    constant = not totals.sums[2, 0] > 0
    sd = np.sqrt(max(0.0, s2[0] - s1[0] ** 2 / n) / (n - 1)) if n > 1 else None
    drawn = w[1:] > 0
    w, mean, raw = w[1:][drawn], s1[1:][drawn] / w[1:][drawn], s2[1:][drawn] / w[1:][drawn]
    var = raw - mean * mean
    spread = var > ZERO_VARIANCE * raw
    means, pivots = np.sort(m + mean), np.sort(mean[spread] / np.sqrt(var[spread]))
    ends = (means[0], means[-1]) if len(means) else (None, None)
    return n, m, sd, n > 1 and constant, means, pivots, int(np.count_nonzero(means < m)), *ends, len(means), len(pivots)


def skewed_summary(totals: Totals) -> tuple:
    """``group_summary``, then the sums of the squares and cubes of x - m, from totals with the pairs ``SKEW_PAIRS``."""
    sample = Totals(totals.origin, totals.pairs, totals.sums[:, :1])
    squares, cubes = sample.at(sample.mean()).sums[2:4, 0].tolist()
    return *group_summary(totals), max(0.0, squares), cubes


def bca_levels(j: DataFrame, p_lo: float, p_hi: float) -> DataFrame:
    """Add the BCa-adjusted quantile levels ``_g_lo`` and ``_g_hi`` to one row per group.

    z0 = Phi^-1(share of replicate means below m), a = sum d^3 / (6 (sum d^2)^1.5),
    g(p) = Phi(z0 + (z0 + z_p) / (1 - a (z0 + z_p))).  Each value is its own
    projection, so the normal functions run once per group.
    """
    j = j.withColumn("_z0", norm_ppf(F.col("_below").cast("double") / F.col("_V").cast("double")))
    acc = F.coalesce(F.try_divide(F.col("_sd3"), F.lit(6.0) * F.pow(F.col("_sd2"), F.lit(1.5))), F.lit(0.0))
    j = j.withColumn("_acc", acc)
    for name, p in (("_zz_lo", p_lo), ("_zz_hi", p_hi)):
        j = j.withColumn(name, F.col("_z0") + F.lit(py_norm_ppf(p)))
    for name, zz in (("_g_lo", "_zz_lo"), ("_g_hi", "_zz_hi")):
        arg = F.col("_z0") + F.col(zz) / (F.lit(1.0) - F.col("_acc") * F.col(zz))
        j = j.withColumn(name, norm_cdf(arg))
    return j


def bootstrap_endpoints(summary: DataFrame, stats: DataFrame, by: Sequence[str], methods: Sequence[str],
                        level: float = 0.95, quantile_rule: str = "linear", min_spread: float | None = None,
                        accel: DataFrame | None = None) -> DataFrame:
    """One row per group and method: ``*by, method, n, estimate, lo, hi, valid_replicates, flat``.

    * n = 1 gives null endpoints; constant data (n >= 2) gives lo = hi = estimate.
    * With ``min_spread``, a group whose replicate means span less than it
      gets lo = min and hi = max of them, and ``flat`` = true.
    * BCa has null endpoints when every replicate mean lies on one side of m.
    """
    by = as_list(by)
    j = join_on_groups(stats, summary, by, how="left")
    j = j.withColumn("_constant", (F.col("n") >= F.lit(2)) & (F.col("xmin") == F.col("xmax")))
    return summary_endpoints(j, by, methods, level, quantile_rule, min_spread, accel)


def summary_endpoints(summary: DataFrame, by: Sequence[str], methods: Sequence[str], level: float = 0.95,
                      quantile_rule: str = "linear", min_spread: float | None = None,
                      accel: DataFrame | None = None) -> DataFrame:
    """``bootstrap_endpoints`` of groups whose summary (``SUMMARY_COLUMNS``) holds their statistics too."""
    by = as_list(by)
    check_level(level)
    q = _quantile(quantile_rule)
    alpha = 1.0 - float(level)
    p_lo, p_hi = alpha / 2.0, 1.0 - alpha / 2.0
    j = summary
    if accel is not None:
        j = join_on_groups(j, accel, by, how="left")
    skewed = "_sd2" in j.columns
    if "bca" in methods and skewed:
        j = bca_levels(j, p_lo, p_hi)
    m, s, n = F.col("m"), F.col("s"), F.col("n")
    mb, V, tb, Vt = F.col("_mb"), F.col("_V"), F.col("_tb"), F.col("_Vt")
    constant = F.col("_constant")
    single = n < F.lit(2)
    if min_spread is not None:
        flat = F.when(single, F.lit(None).cast("boolean")).otherwise(
            constant | (F.coalesce(F.col("mb_max") - F.col("mb_min"), F.lit(0.0)) < F.lit(float(min_spread))))
    else:
        flat = F.when(single, F.lit(None).cast("boolean")).otherwise(constant)

    rows = []
    for method in methods:
        valid = V
        if method == "percentile":
            lo, hi = q(mb, V, p_lo), q(mb, V, p_hi)
        elif method == "basic":
            lo, hi = F.lit(2.0) * m - q(mb, V, p_hi), F.lit(2.0) * m - q(mb, V, p_lo)
        elif method == "student":
            lo, hi = m - s * q(tb, Vt, p_hi), m - s * q(tb, Vt, p_lo)
            valid = Vt
        elif method == "bca":
            if not skewed:
                raise ValueError("BCa needs the centred moments (accel)")
            one_sided = (F.col("_below") <= F.lit(0)) | (F.col("_below") >= V)
            lo = F.when(~one_sided, linear_quantile(mb, V, F.col("_g_lo")))
            hi = F.when(~one_sided, linear_quantile(mb, V, F.col("_g_hi")))
        else:
            raise ValueError(f"unknown bootstrap method {method!r}")
        if min_spread is not None and method in ("percentile", "basic", "student", "bca"):
            spread_flat = F.coalesce(F.col("mb_max") - F.col("mb_min"), F.lit(0.0)) < F.lit(float(min_spread))
            lo = F.when(spread_flat & ~constant, F.col("mb_min")).otherwise(lo)
            hi = F.when(spread_flat & ~constant, F.col("mb_max")).otherwise(hi)
        lo = F.when(single, F.lit(None).cast("double")).when(constant, m).otherwise(lo)
        hi = F.when(single, F.lit(None).cast("double")).when(constant, m).otherwise(hi)
        rows.append(F.struct(
            F.lit(method).alias("method"), lo.cast("double").alias("lo"), hi.cast("double").alias("hi"),
            F.coalesce(valid, F.lit(0)).cast("int").alias("valid_replicates"),
        ))
    out = j.select(*by, "n", m.alias("estimate"), flat.alias("flat"),
                   F.explode(F.array(*rows)).alias("_r"))
    return out.select(*by, F.col("_r.method").alias("method"), "n", "estimate",
                      F.col("_r.lo").alias("lo"), F.col("_r.hi").alias("hi"),
                      F.col("_r.valid_replicates").alias("valid_replicates"), "flat")


def classic_endpoints(stats: DataFrame, by: Sequence[str], methods: Sequence[str], level: float = 0.95,
                      sigma: Column | float | None = None) -> DataFrame:
    """z, t and 1.96 intervals from n, m and s: ``*by, method, n, estimate, lo, hi``.

    ``sigma`` is the known population SD for the z interval: a number, or a
    Column of ``stats`` (for example joined from a catalog).
    """
    by = as_list(by)
    check_level(level)
    n, m, s = F.col("n"), F.col("m"), F.col("s")
    root_n = F.sqrt(n.cast("double"))
    rows = []
    for method in methods:
        if method == "z":
            if sigma is None:
                raise ValueError("the z interval needs a known sigma")
            sig = sigma if isinstance(sigma, Column) else F.lit(float(sigma))
            half = F.lit(py_norm_ppf(1.0 - (1.0 - level) / 2.0)) * sig / root_n
            half = F.when(n >= F.lit(1), half)
        elif method == "t":
            half = F.when(n >= F.lit(2), t_quantile(1.0 - (1.0 - level) / 2.0, n - F.lit(1)) * s / root_n)
        elif method == "1.96":
            half = F.when(n >= F.lit(2), F.lit(1.96) * s / root_n)
        else:
            raise ValueError(f"unknown classical method {method!r}")
        rows.append(F.struct(F.lit(method).alias("method"), (m - half).alias("lo"), (m + half).alias("hi")))
    out = stats.select(*by, "n", F.col("m").alias("estimate"), F.explode(F.array(*rows)).alias("_r"))
    return out.select(*by, F.col("_r.method").alias("method"), "n", "estimate",
                      F.col("_r.lo").alias("lo"), F.col("_r.hi").alias("hi"))
