"""Connected components against plain union of sets, over chains, stars, repeated edges and loops."""

from __future__ import annotations

import random

from bootlane.llm import common
from bootlane.llm.unions import Unions


def test_components(spark, monkeypatch):
    monkeypatch.setattr(common, "PIECE_EDGES", 7)  # so that no task sees a whole group
    draw = random.Random(5)
    ids = draw.sample(range(400), 400)
    edges = list(zip(ids[:60], ids[1:61]))  # a chain in no order
    edges += [(ids[100], i) for i in ids[101:150]] + [(ids[160], ids[161])] * 3 + [(ids[170], ids[170])]
    want = Unions(400)
    want.link(edges)
    roots = want.roots()
    linked = {i for a, b in edges if a != b for i in (a, b)}
    got = common.components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert sorted((r.id, r.component) for r in got) == sorted((i, roots[i]) for i in linked)


def test_no_edges(spark):
    assert common.components(spark.createDataFrame([], "a long, b long")).collect() == []
