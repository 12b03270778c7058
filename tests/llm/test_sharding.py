"""Shards of documents of which very many are equal."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bootlane.llm.sharding import even_shards, propagated


def test_large_group_fills_shard_after_shard(spark):
    """A third of all rows are equal, others come in pairs: groups are cut only where a shard is full."""
    text = F.when(F.col("id") % 3 == 0, "same").when(F.col("id") % 3 == 1, F.floor(F.col("id") / 6).cast("string"))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.coalesce(text, F.concat(F.lit("alone "), "id")).alias("text"))
    rows = even_shards(docs).join(docs, "doc_id").select("text", "shard").collect()
    held, size = defaultdict(Counter), Counter(r.shard for r in rows)
    for r in rows:
        held[r.text][r.shard] += 1
    assert len(rows) == 6000 and set(size.values()) == {375}
    # 2000 equal rows need 5.3 shards; pairs take up to a third of the room in those they share.
    assert len(held["same"]) <= 8
    assert sum(len(shards) > 1 for shards in held.values()) <= 16


def test_groups_gather_where_most_of_them_are(spark):
    """Rows of one text go to the shard that holds most of them; only what finds no room there goes on."""
    held = [("a", 0, 3), ("a", 1, 2), ("b", 1, 4), ("b", 2, 1), ("c", 2, 5), ("c", 0, 1)]
    rows = [(f"{link}{shard}{i}", link, shard) for link, shard, n in held for i in range(n)]
    linked = spark.createDataFrame(rows, "doc_id string, link string, shard int")
    roomy = Counter((r.link, r.shard) for r in propagated(linked, [6, 6, 6]).collect())
    assert roomy == {("a", 0): 5, ("b", 1): 5, ("c", 2): 6}
    tight = propagated(linked, [8, 6, 2]).collect()
    assert sorted(r.doc_id for r in tight) == sorted(r[0] for r in rows)
    assert Counter(r.shard for r in tight) == {0: 8, 1: 6, 2: 2}
