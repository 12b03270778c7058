"""Positions in a total order from a distributed sort, against Python's sort."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F

from bootlane.operators.index import global_position
from bootlane.plans.profiles import listing_with_summary
from bootlane.sources.masses import current_weighings


def test_positions_follow_python_sort(spark):
    rnd = random.Random(3)
    # Made-up labels: repeats, an empty label, accents and long strings.
    labels = ["", "Tom", "tom", "Émile", "zoë", "Zoe", " x", "a" * 300]
    rows = [(i, rnd.choice(labels) + rnd.choice(["", "b", "é"])) for i in rnd.sample(range(10_000), 2_000)]
    df = spark.createDataFrame(rows, "id long, label string").repartition(13)
    got = global_position(df, ["label", "id"]).collect()
    want = sorted(rows, key=lambda r: (r[1].encode("utf-8"), r[0]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, len(rows) + 1))
    assert [(r["id"], r["label"]) for r in by_pos] == want


def test_listing_is_numbered_in_label_order(spark, small):
    out = sorted(listing_with_summary(spark, small).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    detail, tail = out[:-2], out[-2:]
    assert [r["label"] for r in tail] == ["mean", "sd"]
    labels = [r["label"] for r in detail]
    assert labels == sorted(labels)
    assert all(lab == unicodedata.normalize("NFC", lab) and lab == lab.strip(" ") for lab in labels)
    current = current_weighings(spark.read.parquet(f"{small}/cat_masses.parquet"))
    usable = current.filter((F.col("dataset_id") == 9) & F.col("mass").isNotNull() & ~F.isnan("mass"))
    assert len(detail) == usable.count()
