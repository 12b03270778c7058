"""The public entry point: bootstrap confidence intervals for every group of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlane.functions.draws import key_string
from bootlane.operators.groups import as_list, clean_measure, join_on_groups, sample_stats
from bootlane.operators.intervals import (
    BOOTSTRAP_METHODS,
    CLASSIC_METHODS,
    SKEW_COLUMNS,
    SKEW_PAIRS,
    SUMMARY_COLUMNS,
    centred_moments,
    check_level,
    check_replicates,
    classic_endpoints,
    group_summary,
    replicate_moments,
    skewed_summary,
    summarize_replicates,
    summary_endpoints,
)
from bootlane.operators.resample import DEFAULT_BLOCK_ROWS, assign_blocks, block_totals, prepare, pure_sums
from bootlane.operators.vectors import Totals, poisson_totals

KINDS = ("poisson", "pure")


def check_methods(methods: Sequence[str]) -> None:
    for mth in methods:
        if mth not in BOOTSTRAP_METHODS and mth not in CLASSIC_METHODS:
            raise ValueError(f"unknown interval method {mth!r}")


class Replicates:
    """One resampling of one DataFrame: its replicates, and the intervals made from them.

    Build it once and ask for several interval methods or levels; they all
    read the same replicates. Poisson replicates come as vectors, one row per
    group, from a single pass that moves no rows; classic ones from hash blocks.

    ``stats`` has each group's size, mean, SD and extremes, ``sums`` its sums in
    every replicate about its mean, and ``moments`` what they say about each.
    """

    def __init__(self, df: DataFrame, value: str | Column, key: Sequence[str], by: Sequence[str] = (),
                 kind: str = "poisson", replicates: int = 1000, seed: int = 42,
                 block_rows: int = DEFAULT_BLOCK_ROWS):
        if kind not in KINDS:
            raise ValueError(f"unknown resampling kind {kind!r}; use 'poisson' or 'pure'")
        check_replicates(replicates)
        self.by = as_list(by)
        self.kind = kind
        self.replicates = int(replicates)
        self.seed = int(seed)
        self._df, self._value = df, value
        if kind == "poisson":
            self._rows = clean_measure(df.withColumn("_key", key_string(as_list(key))), value, self.by, keep=["_key"])
            self.stats = sample_stats(self._rows, self.by)
        else:
            rows, self.stats = prepare(df, value, as_list(key), self.by, self.seed)
            blocked = assign_blocks(rows, self.by, block_rows)
            totals = block_totals(blocked, self.by, self.replicates, self.seed)
            self.sums = pure_sums(blocked, totals, self.by, self.seed)

    def _vectors(self, finish: Callable[[Totals], tuple], columns: str, pairs: Sequence[tuple[int, ...]] = ((0, 0),)) -> DataFrame:
        return poisson_totals(self._rows, ["_x"], ["_key"], self.by, pairs, self.replicates, self.seed,
                              finish=finish, columns=columns)

    @cached_property
    def sums(self) -> DataFrame:
        """``*by, b, W, S1, S2``: each replicate's size, and its sums of x - m and of its square."""

        def about_mean(totals: Totals) -> tuple:
            w, s1, s2 = totals.at(totals.mean()[:1]).sums[:, 1:]
            return ([(b, round(x), y, z) for b, (x, y, z) in enumerate(zip(w, s1, s2), 1)],)

        found = self._vectors(about_mean, "parts array<struct<b: long, W: long, S1: double, S2: double>>")
        return found.select(*self.by, F.inline("parts"))

    @cached_property
    def moments(self) -> DataFrame:
        return replicate_moments(self.sums, self.stats, self.by, self.kind)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per group with ``SUMMARY_COLUMNS``."""
        if self.kind == "poisson":
            return self._one_row_at_least(self._vectors(group_summary, SUMMARY_COLUMNS))
        constant = (F.col("n") >= 2) & (F.col("xmin") == F.col("xmax"))
        return join_on_groups(self.stats, summarize_replicates(self.moments, self.by), self.by, "left").withColumn("_constant", constant)

    def _one_row_at_least(self, found: DataFrame) -> DataFrame:
        """A whole table has a row even if it is empty."""
        if self.by:
            return found
        return found.agg(*(F.first(c).alias(c) for c in found.columns)).withColumn("n", F.coalesce("n", F.lit(0)))

    def intervals(self, methods: Sequence[str] = ("percentile",), level: float = 0.95,
                  quantile_rule: str = "linear", min_spread: float | None = None) -> DataFrame:
        """``*by, method, n, estimate, lo, hi, valid_replicates, flat`` per group and method."""
        check_methods(methods)
        accel = None
        if "bca" in methods and self.kind == "poisson":
            # The skewness comes with each group's replicates, so that these need not be moved to join it.
            summary = self._one_row_at_least(self._vectors(skewed_summary, f"{SUMMARY_COLUMNS}, {SKEW_COLUMNS}", SKEW_PAIRS))
        else:
            summary = self.summary
            if "bca" in methods:
                accel = centred_moments(self._df, self._value, self.by)
        return summary_endpoints(summary, self.by, list(methods), level, quantile_rule, min_spread, accel)


def trial_summaries(df: DataFrame, value: str, key: Sequence[str] | str, by: Sequence[str] | str, replicates: int, seed: int,
                    trials: int = 1, numbers: Callable[[tuple], np.ndarray] | None = None) -> DataFrame:
    """``SUMMARY_COLUMNS`` of repeated Poisson bootstraps: one row per group and ``slot``, counted from 0.

    Each slot takes the next ``replicates`` replicate numbers: those from 1 on for
    ``trials`` slots, or the ones that ``numbers`` names for a group. Equal numbers
    give equal weights, so a trial's numbers decide its result, whatever else is drawn.
    """

    def each_slot(totals: Totals) -> tuple:
        sample = totals.sums[:, :1]
        parts = np.split(totals.sums[:, 1:], totals.sums.shape[1] // replicates, axis=1)
        return ([(slot, *group_summary(Totals(totals.origin, totals.pairs, np.hstack([sample, part]))))
                 for slot, part in enumerate(parts)],)

    by = as_list(by)
    fields = SUMMARY_COLUMNS.replace(" ", ": ").replace(",: ", ", ")
    found = poisson_totals(df, [value], as_list(key), by, [(0, 0)], trials * replicates, seed, numbers=numbers,
                           finish=each_slot, columns=f"slots array<struct<slot: int, {fields}>>")
    return found.select(*by, F.inline("slots"))


def bootstrap_ci(df: DataFrame, value: str | Column, key: Sequence[str] | str, by: Sequence[str] | str = (),
                 kind: str = "poisson", method: str | Sequence[str] = "percentile", replicates: int = 1000,
                 level: float = 0.95, seed: int = 42, quantile_rule: str = "linear",
                 min_spread: float | None = None, sigma: Column | float | None = None) -> DataFrame:
    """Confidence intervals for the mean of ``value`` in every group of ``df``.

    ``key`` names columns that identify a row uniquely; draws are a pure
    function of (seed, key, replicate), so results do not depend on
    partitioning.  ``method`` is one name or a list; bootstrap methods
    (percentile, basic, student, bca) share one set of replicates, and the
    classical z, t and 1.96 intervals need no resampling.

    Returns ``*by, method, n, estimate, lo, hi, valid_replicates, flat``;
    classical rows have null ``valid_replicates`` and ``flat``.
    """
    methods = [method] if isinstance(method, str) else list(method)
    check_methods(methods)
    check_level(level)
    check_replicates(replicates)
    if kind not in KINDS:
        raise ValueError(f"unknown resampling kind {kind!r}; use 'poisson' or 'pure'")
    if quantile_rule not in ("linear", "order"):
        raise ValueError(f"unknown quantile rule {quantile_rule!r}")
    key_cols = as_list(key)
    by_cols = as_list(by)
    boot = [mth for mth in methods if mth in BOOTSTRAP_METHODS]
    classic = [mth for mth in methods if mth in CLASSIC_METHODS]
    parts = []
    if boot:
        reps = Replicates(df, value, key_cols, by_cols, kind, replicates, seed)
        parts.append(reps.intervals(boot, level, quantile_rule, min_spread))
        stats = reps.stats
    else:
        stats = sample_stats(clean_measure(df, value, by_cols), by_cols)
    if classic:
        cl = classic_endpoints(stats, by_cols, classic, level, sigma)
        parts.append(cl.select(*by_cols, "method", "n", "estimate", "lo", "hi",
                               F.lit(None).cast("int").alias("valid_replicates"),
                               F.lit(None).cast("boolean").alias("flat")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
