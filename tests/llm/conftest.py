"""Tables for the tests: the smallest generated ones, and the odd ones with nulls and repeated values."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def docs(spark, folder):
    """The documents as a list of (doc_id, text, source)."""
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    return [tuple(r) for r in rows]
