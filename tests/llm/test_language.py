"""Language identification: accuracy on documents kept from training, exact bundles, and odd rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np

from bootlane.llm import jobs
from bootlane.llm.language import SIZE, bundles, language_model, language_of, letter_vectors


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.document_languages(spark, folder).collect()
    marked = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    assert Counter(r.doc_id for r in rows) == Counter(list(marked))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    assert len(held) > 200 and np.mean([r.lang_pred == marked[r.doc_id] for r in held]) > 0.98


def test_bundles_add_up_bound_letters():
    texts, groups = ["ab", "", "aba c", "öab"], np.array([0, 1, 1, 2])
    want = np.zeros((3, SIZE))
    vector = {c: letter_vectors(np.array([ord(c)]))[0].astype(int) for c in " abcö"}
    for text, group in zip(texts, groups):
        padded = f" {text} "
        for x, y, z in zip(padded, padded[1:], padded[2:]):
            want[group] += np.roll(vector[x], 2) * np.roll(vector[y], 1) * vector[z]
    assert np.array_equal(bundles(texts, groups, 3), want)
    assert abs(vector["a"] @ vector["b"]) < SIZE / 5


def test_odd_rows(spark):
    rows = [
        (1, "the cat sat on the mat and then the hat", "en"), (2, "die Katze und der Hund sind nicht hier", "de"),
        (3, None, "en"), (4, "12 + 3 = 15!", None), (5, "THE HAT", None), (5, "THE HAT", None), (None, "der Hund", None),
        (6, "the cat and the hat. " * 50_000, None), (7, "", "fr"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "0 AS score", "'x' AS place")
    model = language_model(docs)
    assert model.names == ["de", "en"]
    got = docs.select("doc_id", language_of(model)("text").alias("f")).select("doc_id", "f.*").collect()
    assert [r.lang for r in got] == ["en", "de", "und", "und", "en", "en", "de", "en", "und"]
    assert all(r.score == 0 for r in got if r.lang == "und")
    nothing = language_model(docs.limit(0))
    assert {r[0].lang for r in docs.select(language_of(nothing)("text")).collect()} == {"und"}
    assert docs.limit(0).select(language_of(model)("text")).collect() == []
