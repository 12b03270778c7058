"""The weighted draw against a plain computation, and its behaviour on odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bootlane.llm import jobs
from bootlane.llm.resampling import first_rows, resample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]


def drawn(docs, target, percent=5, least=20):
    """Rows (id, n_features, weight, score, rank) of all documents, given as (id, text)."""
    own = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    size, aim = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (size + 10000) / ((s[b] + 1) * (aim + 10000)))) for b in range(10000)]
    rows = []
    for i, words, found in own:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[:len(able) * percent // 100], 1)}
    return {(i, n, w, score, rank.get(i)) for i, _, n, w, score in rows}


def test_whole_tables(spark, folder, docs):
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = [tuple(r) for r in jobs.documents_like_benchmark(spark, folder).collect()]
    assert len(got) == len(docs) and set(got) == drawn([(i, t) for i, t, _ in docs], target)


def test_odd_rows(spark):
    long = "Über-Maß 3 words\tÄ " * 20_000
    rows = [(1, long, "a"), (2, None, "b"), (3, "", None), (4, "one two three", "x"), (4, "one two three", "x"), (None, "one two", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").withColumn("bucket", F.lit(1)).withColumn("rank", F.lit(0))
    target = spark.createDataFrame([("one two three four",), (None,)], "text string")
    got = sorted((tuple(r) for r in resample(docs, target, percent=50, least_words=2).collect()), key=str)
    assert len(got) == 6
    by_id = drawn([(i, t) for i, t, _ in rows if i is not None] + [("", "one two")], ["one two three four"])
    assert {r[1:4] for r in got} == {r[1:4] for r in by_id}
    assert sorted(r[4] for r in got if r[4]) == [1, 2]
    empty = docs.limit(0)
    assert resample(empty, target).collect() == []
    assert len(resample(docs, target.limit(0)).collect()) == 6


@pytest.mark.parametrize("k", [0, 1, 7, 499, 500, 501, 999, 1000])
def test_first_rows(spark, k):
    rows = spark.range(1000).selectExpr("if(id < 700, 5, id * 1000000007) AS a", "id % 3 AS b", "id AS c")
    want = sorted(tuple(r) for r in rows.collect())[:k]
    assert sorted(tuple(r) for r in rows.where(first_rows(rows, ["a", "b", "c"], k)).collect()) == want
