"""Seeded draws and distribution functions against values worked out independently."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bootlane.functions.distributions import (
    norm_cdf,
    norm_ppf,
    py_norm_cdf,
    py_norm_ppf,
    py_t_central_prob,
    py_t_ppf,
    t_central_prob,
    t_quantile,
)
from bootlane.functions.draws import (
    key_string,
    poisson_weight,
    py_mixed_bits,
    py_poisson_weight,
    py_row_words,
    py_uniform,
    row_hash_columns,
    with_uniform,
)

# (key, replicate, a, c, mixed value, uniform, Poisson weight, classic index of 1500)
KNOWN_DRAWS = [
    (0, 1, 2836948935, 3788281373, 408282346, 0.095060642, 0, 142),
    (0, 2, 2836948935, 3788281373, 4066471822, 0.946799252, 3, 1420),
    (1, 1, 1494077868, 2633485229, 2096458853, 0.488119864, 1, 732),
    (1499, 1000, 3518660379, 3489214925, 305579406, 0.071148250, 0, 106),
]


@pytest.mark.parametrize("key, b, a, c, x, u, w, idx", KNOWN_DRAWS)
def test_python_draws(key, b, a, c, x, u, w, idx):
    assert py_row_words(42, str(key)) == (a, c)
    assert py_mixed_bits(a, c, b) == x
    assert py_uniform(a, c, b) == pytest.approx(u, abs=1e-9)
    assert py_poisson_weight(u) == w
    assert int(u * 1500) == idx


def test_spark_draws_match_python_and_checksum(spark):
    keys = spark.range(1500).withColumn("_key", key_string(["id"]))
    a, c = row_hash_columns(F.col("_key"), 42)
    rows = keys.withColumn("_a", a).withColumn("_c", c).withColumn(
        "b", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(1000).cast("long"))))
    u = with_uniform(rows, "_a", "_c", "b")
    x = (F.col("_u") * F.lit(4294967296.0) - F.lit(0.5)).cast("long")
    total = u.agg(F.sum(x)).first()[0]
    assert total == 3221553122092181
    sample = u.filter(F.col("id").isin(0, 1, 1499) & F.col("b").isin(1, 2, 1000)) \
        .select("id", "b", "_u", poisson_weight(F.col("_u")).alias("w")).collect()
    for r in sample:
        aa, cc = py_row_words(42, str(r["id"]))
        assert r["_u"] == pytest.approx(py_uniform(aa, cc, r["b"]), abs=1e-15)
        assert r["w"] == py_poisson_weight(r["_u"])


def test_composite_keys_are_unambiguous(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c")], "p string, q string")
    keys = [r[0] for r in df.select(key_string(["p", "q"])).collect()]
    assert len(set(keys)) == 4


T_TABLE = [(1, 12.706204736, 0.699657108), (4, 2.776445105, 0.878445360), (9, 2.262157163, 0.918355595),
           (30, 2.042272456, 0.940657687), (99, 1.984216952, 0.947192886), (200, 1.971896224, 0.948615159)]


@pytest.mark.parametrize("df, t975, level", T_TABLE)
def test_t_values(spark, df, t975, level):
    assert py_t_ppf(0.975, df) == pytest.approx(t975, abs=1e-8)
    assert py_t_central_prob(1.96, df) == pytest.approx(level, abs=1e-8)
    row = spark.range(1).select(t_quantile(0.975, F.lit(df)).alias("q"),
                                t_central_prob(1.96, F.lit(df)).alias("lvl")).first()
    assert row["q"] == pytest.approx(t975, abs=1e-8)
    assert row["lvl"] == pytest.approx(level, abs=1e-8)


def test_large_df_limits(spark):
    row = spark.range(1).select(t_quantile(0.975, F.lit(10 ** 7)).alias("q"),
                                t_central_prob(1.96, F.lit(10 ** 7)).alias("lvl")).first()
    assert row["q"] == pytest.approx(py_norm_ppf(0.975), abs=1e-6)
    assert row["lvl"] == pytest.approx(0.95000421, abs=1e-7)


def test_normal_columns(spark):
    df = spark.createDataFrame([(0.025, -1.96), (0.5, 0.0), (0.999, 3.1), (0.0, None)], "p double, x double")
    rows = df.select("p", "x", norm_ppf(F.col("p")).alias("z"), norm_cdf(F.col("x")).alias("c")).collect()
    for r in rows:
        if 0 < r["p"] < 1:
            assert r["z"] == pytest.approx(py_norm_ppf(r["p"]), abs=1e-12)
        else:
            assert r["z"] is None
        if r["x"] is not None:
            assert r["c"] == pytest.approx(py_norm_cdf(r["x"]), abs=1e-12)
    assert py_norm_ppf(0.975) == pytest.approx(1.959963985, abs=1e-9)
