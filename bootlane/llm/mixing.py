"""Mixing sources to target weights along a training curriculum."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bootlane.llm.common import stored, word_count
from bootlane.operators.groups import join_on_groups
from bootlane.operators.index import global_position

#: Weight of a source at the start and the end of training, linear between; its share follows the mean of both.
#: Sources take these in turn: mean weights of 5, 2 and 1, the heavy ones early, the light ones late.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
#: Documents summed up in one window.
BUCKET_ROWS = 2_000


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]], share: float, cap: float) -> DataFrame:
    """Words that the mix takes from each source: ``source, rows, source_size, start, end, target``.

    All sources share ``share`` times all words by their mean weights. A target
    stops at ``cap`` times its source's size, and what that leaves over is
    shared among the others by weight until none is above. Each pass over the
    table of sources is one aggregation; the sources stay in Spark.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    turn = F.pmod(F.col("turn") - 1, F.lit(len(schedules))).cast("int")
    pick = lambda i: F.array(*(F.lit(float(s[i])) for s in schedules))[turn]
    sources = stored(
        global_position(totals, [F.col("source").asc_nulls_last()], "turn")
        .select("source", "rows", "source_size", pick(0).alias("start"), pick(1).alias("end"))
        .withColumn("weight", F.expr("(start + end) / 2")).withColumn("most", F.col("source_size") * F.lit(float(cap))),
        "sources",
    )
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_most = F.col("most") <= F.lit(level) * F.col("weight")
        held, weight, n = sources.agg(
            F.coalesce(F.sum(F.when(at_most, F.col("most"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_most, F.col("weight"))), F.lit(0.0)), F.count(F.when(at_most, 1)),
        ).first()
        if n == full or not weight:
            break
        level, full = (wanted - held) / weight, n
    level = level if weight else math.inf
    target = F.least(F.col("most"), F.col("weight") * F.lit(level)) if math.isfinite(level) else F.col("most")
    return sources.select("source", "rows", "source_size", "start", "end", target.alias("target"))


def curriculum(
    docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = 1.5, cap: float = 2.0,
    seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """What a mix takes from each document and when: one row for each input row.

    Returns ``doc_id, size, source_size, target, taken, passes``. ``size`` is
    the number of words, 0 for a null text. A source's documents stand in an
    order keyed by ``seed`` and id, and are taken from its start, again and
    again, until the source's target is reached; the last one is taken in part.
    ``passes`` lists the times a document is taken: ``position`` in training
    (0 to 1) and ``words``. Positions come from the source's schedule: the
    demand summed up from the start of training is inverted at the words taken
    before the document. Documents without words are never taken. A null source
    is a source of its own, after all others; null ids are allowed, and rows
    that repeat are documents of their own. Reruns agree.
    """
    order = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 32)).alias("order")
    sizes = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                    word_count(F.col(text_col)).alias("size"), order),
        "sizes",
    )
    sources = source_targets(sizes, schedules, share, cap)
    bucket = F.floor(F.col("order") * F.ceil(F.col("rows") / BUCKET_ROWS) / F.lit(float(1 << 32)))
    rows = join_on_groups(sizes, sources, ["source"]).withColumn("bucket", bucket)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")).select(
        "source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = join_on_groups(
        rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))), sums, ["source", "bucket"]
    )

    def taken(turn):
        """The pass number ``turn``: where in training it starts, and how many words it takes."""
        at = F.col("offset") + F.col("before") + turn * F.col("source_size")
        words = F.least(F.col("size"), F.round("target").cast("long") - at)
        done = at / F.col("target") * (F.col("start") + F.col("end")) / 2
        position = 2 * done / (F.col("start") + F.sqrt(F.col("start") ** 2 + 2 * (F.col("end") - F.col("start")) * done))
        return F.struct(F.when(words > 0, F.coalesce(position, F.lit(0.0))).alias("position"), words.alias("words"))

    turns = F.array(*(F.lit(i).cast("long") for i in range(math.ceil(cap))))
    passes = F.filter(F.transform(turns, taken), lambda p: p["words"] > 0)
    return rows.withColumn("passes", passes).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("taken"), "passes",
    )


def training_mix(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """The curriculum, range-sorted by the position at which a document is first taken; untaken ones last."""
    first = F.col("passes")[0]["position"]
    mix = curriculum(docs, id_col=id_col, **how).withColumn("position", F.when(F.size("passes") > 0, first))
    return mix.orderBy(F.col("position").asc_nulls_last(), "doc_id")
