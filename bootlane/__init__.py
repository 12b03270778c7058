"""bootlane: bootstrap confidence intervals over large tables, built on Spark.

Given a DataFrame, a numeric column and optional grouping keys, bootlane
resamples the rows on the cluster (Poisson weights or classic draws with
replacement), and returns percentile, studentized, basic and BCa intervals
next to the classical z, t and 1.96 intervals, with diagnostics that show how
stable the intervals are and how often they cover the truth.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
