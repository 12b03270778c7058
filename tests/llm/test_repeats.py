"""Periodic runs against a search through all periods and starts."""

from __future__ import annotations

import random

import numpy as np

from bootlane.llm.repeats import periodic_runs, repeat_report, word_repeats


def runs_of(words):
    """All (start, length, period), by trying every period at every word."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            end = i
            while end < n and words[end] == words[end - q]:
                end += 1
            start, length = i - q, end - i + q
            shorter = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((start, length, q))
            i = end
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_random_texts():
    pick = random.Random(5)
    for _ in range(1500):
        texts = []
        for _ in range(pick.randint(1, 4)):
            kinds = pick.choice([1, 2, 3, 8])
            words = [pick.randint(0, kinds) for _ in range(pick.randint(0, 40))]
            for _ in range(pick.randint(0, 2)):
                at = pick.randint(0, len(words))
                words[at:at] = words[:pick.randint(1, 6)] * pick.randint(2, 6)
            texts.append(words)
        want, before = [], 0
        for words in texts:
            want += [(before + s, n, q) for s, n, q in runs_of(words)]
            before += len(words)
        flat = np.array([w for words in texts for w in words], np.int64)
        got = periodic_runs(flat, np.repeat(np.arange(len(texts)), [len(words) for words in texts]))
        assert [tuple(r) for r in got.tolist()] == want


def test_texts(spark):
    rows = [
        (1, "a b a b\ta b a b c"), (2, None), (3, ""), (None, "x x x x x"), (4, "  x x x x x x"), (4, "  x x x x x x"),
        (5, "go " * 300_000), (6, " ".join(str(i % 5_000) for i in range(100_000))),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS start")
    got = docs.select("doc_id", "text", word_repeats(docs.text).alias("r")).collect()
    found = {(r.doc_id, r.text): ([tuple(x) for x in r.r.runs], r.r.collapsed) for r in got}
    assert len(got) == len(rows)
    assert [found[r] for r in rows[:6]] == [
        ([(0, 8, 2)], "a b c"), ([], ""), ([], ""), ([], "x x x x x"), ([(1, 6, 1)], "  x"), ([(1, 6, 1)], "  x"),
    ]
    assert found[rows[6]] == ([(0, 300_000, 1)], "go")
    assert found[rows[7]] == ([(0, 100_000, 5_000)], " ".join(map(str, range(5_000))))
    report = {r.doc_id: r for r in repeat_report(docs).collect()}
    assert tuple(report[1])[1:6] == (1, 0, 8, 2, 4000)
    assert tuple(report[2])[1:6] == (0, None, None, None, None)
    assert repeat_report(docs.limit(0)).collect() == []
