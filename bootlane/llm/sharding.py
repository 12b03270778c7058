"""Dealing documents into even shards that keep linked documents together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlane.llm.common import stored
from bootlane.operators.index import global_position


def propagated(linked: DataFrame, quotas: list[int]) -> DataFrame:
    """Move linked rows (columns ``link``, ``shard``, ``doc_id`` and others) to where most of their neighbours are.

    Rows with the same ``link`` are neighbours. In each round, every group
    votes for the shard, among those with room, that holds most of it, and its
    rows ask for a place there. Exactly as many as there is room for get one,
    larger groups first, and keep it; the others vote again. So each round
    either ends the work or fills a shard, and a group is cut only where one is full.
    """
    settled, room = linked.limit(0), list(quotas)
    columns = linked.columns
    while True:
        free = F.get(F.array(*map(F.lit, room)), F.col("shard"))
        ranked = F.when(free > 0, F.struct("count", F.xxhash64("link", "shard"), "shard"))
        # A group that is in full shards only goes to one that its hash picks.
        open_shards = F.array(*(F.lit(s) for s, places in enumerate(room) if places))
        other = F.get(open_shards, F.pmod(F.xxhash64("link"), F.size(open_shards)).cast("int"))
        votes = stored(
            linked.groupBy("link", "shard").count().groupBy("link").agg(F.max(ranked)["shard"].alias("best"), F.sum("count").alias("members"))
            .select(F.col("link").alias("of"), F.coalesce("best", other).alias("to"), "members"),
            "votes",
        )
        asking = global_position(
            linked.join(votes, F.col("link") == F.col("of")), ["to", F.desc("members"), "link", "doc_id"], "position"
        )
        asked = {s: n for s, n in asking.groupBy("to").count().collect()}
        counts = [asked.get(s, 0) for s in range(len(quotas))]
        limits = [start + places for start, places in zip(accumulate(counts, initial=0), room)]
        gets_in = F.col("position") <= F.get(F.array(*map(F.lit, limits)), F.col("to"))
        settled = settled.unionByName(asking.where(gets_in).withColumn("shard", F.col("to")).select(columns))
        if all(n <= places for n, places in zip(counts, room)):
            return settled
        linked = asking.where(~gets_in).select(columns)
        room = [max(0, places - n) for n, places in zip(counts, room)]


def even_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, shard, slot`` for each input row: size
    is the UTF-8 bytes of the text plus 1, slots count from 0 in each shard
    without gaps. Documents with equal texts are linked, and label propagation
    gathers them from the shards that a hash of their ids names; a group is cut
    only where a shard is full. Documents without a copy fill what room is left.
    A null text counts as an empty one. Rows that repeat are documents of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.md5(text).alias("link"),
            F.pmod(F.xxhash64(F.col(id_col)), F.lit(shards)).cast("int").alias("shard"),
        ),
        "documents",
    )
    n = rows.count()
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    copied = stored(rows.groupBy("link").count().where("count > 1").select(F.col("link").alias("copied")), "copied")
    marked = stored(rows.join(copied, F.col("link") == F.col("copied"), "left"), "marked")
    linked = stored(propagated(marked.where("copied is not null").drop("copied"), quotas), "gathered")
    held = {s: c for s, c in linked.groupBy("shard").count().collect()}

    # In this order come the linked rows by shard, then the others; so a row's position tells its place among its kind.
    alone = marked.where("copied is null").select(*linked.columns, F.lit(True).alias("alone"))
    placed = global_position(
        linked.withColumn("alone", F.lit(False)).unionByName(alone),
        ["alone", F.when(~F.col("alone"), F.col("shard")), "link", "doc_id"], "position",
    )
    counts = [held.get(s, 0) for s in range(shards)]
    kept = [min(c, q) for c, q in zip(counts, quotas)]
    array = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    starts = array(accumulate(counts, initial=0))
    stay = array(kept)
    spare = array(accumulate((c - k for c, k in zip(counts, kept)), initial=0))
    room = array(accumulate((q - k for q, k in zip(quotas, kept)), initial=0))
    at, shard = F.col("position") - 1, F.col("shard")
    placed = placed.withColumn("own", at - F.get(starts, shard))
    stays = ~F.col("alone") & (F.col("own") < F.get(stay, shard))
    filler = F.when(F.col("alone"), at - sum(kept)).otherwise(F.col("own") - F.get(stay, shard) + F.get(spare, shard))
    placed = placed.withColumn("filler", F.when(~stays, filler))
    to = F.size(F.filter(room, lambda end: end <= F.col("filler"))) - 1
    placed = placed.withColumn("new", F.when(F.col("filler").isNull(), shard).otherwise(to))
    slot = F.when(F.col("filler").isNull(), F.col("own")).otherwise(
        F.get(stay, F.col("new")) + F.col("filler") - F.get(room, F.col("new"))
    )
    return placed.select("doc_id", "size", "text_crc32", F.col("new").cast("int").alias("shard"), slot.alias("slot"))
