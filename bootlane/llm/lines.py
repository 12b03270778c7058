"""Dropping lines that earlier documents already hold, batch by batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlane.llm.common import BLANKS, free_name, stored

#: Batches into which a whole table is cut, in the order of ids.
BATCHES = 4
#: Runs of one level that are merged into one of the next.
RUNS_PER_LEVEL = 3


def line_key(line: Column) -> Column:
    """A line without outer white space, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class LineRuns:
    """The lines seen so far and the first document of each, as sorted runs in levels.

    A run is a stored table of 128-bit line hashes, sorted within its parts.
    Each batch adds one run at level 0; once a level has ``runs_per_level``
    runs, they become one run of the next level, so a line is rewritten only
    a logarithmic number of times.
    """

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level, self.levels = runs_per_level, [[]]

    def seen(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in ``batch`` (``doc_id, place, h1, h2``; ids above all before) and return its repeated lines."""
        fresh = batch.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
        if (seen := self.seen()) is not None:
            fresh = fresh.join(seen, ["h1", "h2"], "left_anti")
        self.levels[0].append(stored(fresh.sortWithinPartitions("h1", "h2"), "line-run"))
        known = self.seen()
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.runs_per_level:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                merged = reduce(DataFrame.unionByName, runs).repartition("h1", "h2").sortWithinPartitions("h1", "h2")
                self.levels[level + 1].append(stored(merged, "line-run"))
                self.levels[level] = []
        return batch.join(known, ["h1", "h2"]).where("first <> doc_id").select("doc_id", "place")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = BATCHES
) -> DataFrame:
    """Drop every line that a document with a smaller id holds too.

    Lines compare without outer white space and without regard to the case of
    A-Z; keys shorter than ``min_chars`` code points never count. All of a
    line's occurrences in the first document stay. Returns ``docs`` with the
    remaining lines as text and the added columns ``n_lines`` (before) and
    ``n_dropped``; columns of those names are replaced. A null text becomes one
    empty line. Rows with equal ids are one document; rows with a null id keep
    their lines and are not compared.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    keys = F.transform(lines, lambda line: F.when(F.char_length(line) >= min_chars, line_key(line)))
    hashed = stored(
        docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.posexplode(keys).alias("place", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "lines",
    )
    cuts = hashed.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    runs, repeated = LineRuns(), []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds, bounds[1:]):
        batch = hashed if low is None else hashed.where(F.col("doc_id") > low)
        repeated.append(runs.add(batch if high is None else batch.where(F.col("doc_id") <= high)))
    split, owner, places = (free_name(docs, c) for c in ("lines_of", "repeats_of", "repeats"))
    by_doc = reduce(DataFrame.unionByName, repeated).groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("place").alias(places))
    # The lines are split below the join, once; picking them by number above it then takes linear time.
    joined = docs.withColumn(split, lines).drop(text_col).join(by_doc, F.col(id_col) == F.col(owner), "left")
    numbers = F.sequence(F.lit(0), F.size(split) - 1)
    kept = F.transform(F.array_except(numbers, F.col(places)), lambda i: F.col(split)[i])
    made = {
        text_col: F.array_join(F.when(F.col(places).isNull(), F.col(split)).otherwise(kept), "\n"),
        "n_lines": F.size(split).cast("long"), "n_dropped": F.coalesce(F.array_size(places), F.lit(0)).cast("long"),
    }
    names = [*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns)]
    return joined.select(*(made[c].alias(c) if c in made else F.col(c) for c in names))
