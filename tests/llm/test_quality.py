"""The quality model on rows that tables may hold."""

from __future__ import annotations

from bootlane.llm.quality import quality_model


def test_quality_model_ignores_clashing_columns(spark):
    docs = spark.createDataFrame([(i, f"A line of text, number {i}.", 5) for i in range(20)], "doc_id long, text string, quality int")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")
    assert quality_model(docs, labels).score(["A line."])[0] >= 0
