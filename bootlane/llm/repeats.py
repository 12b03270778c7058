"""Periodic runs of words: stretches in which the same few words come again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run is at least so many words and so many periods long.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Bytes of text that a task looks at together; a longer text is looked at alone.
PIECE_BYTES = 4_000_000


def periodic_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs in numbered words, as rows of first word, length and smallest period, by first word and period.

    ``texts`` numbers the text of each word, ascending; no run crosses texts.

    Works along the diagonals of the table that compares each word with the
    earlier ones. A word's latest earlier occurrence names a diagonal, its lag.
    While the next words stay on it, its match grows; when they leave it, it
    ends, and is a run if it is long enough. Taking every earlier occurrence
    would be quadratic in texts that repeat one word. So a word counts as
    occurring again only if the ``span`` words from it do, for spans of 1, 2, 4
    and so on: within a run whose period is at most the span, the latest
    such occurrence always lies one period back, so one diagonal is enough.
    Only words whose span occurs twice are kept for the next one.
    """
    found = []
    at, code, span = np.arange(len(words)), texts * (words.max(initial=0) + 1) + words, 1
    while len(at):
        order = np.argsort(code, kind="stable")
        again = code[order[1:]] == code[order[:-1]]
        lag = np.zeros(len(at), np.int64)
        lag[order[1:][again]] = (at[order[1:]] - at[order[:-1]])[again]
        # Diagonals at this span: neighbouring words with the same lag.
        ends = np.flatnonzero((np.diff(lag, append=-1) != 0) | (np.diff(at, append=-1) != 1))
        starts = np.concatenate([[0], ends[:-1] + 1])
        period = lag[starts]
        first, length = at[starts] - period, at[ends] - at[starts] + span + period
        enough = (2 * period > span) & (period <= span) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append(np.stack([first, length, period], 1)[enough])
        # Twice the span: pairs of spans that follow each other, both repeated, within a text.
        twice = np.zeros(len(at), bool)
        twice[order[1:][again]] = True
        twice[order[:-1][again]] = True
        at, code = at[twice], code[twice]
        next_at = np.searchsorted(at, at + span)
        both = next_at < len(at)
        both[both] = (at[next_at[both]] == at[both] + span) & (texts[at[next_at[both]]] == texts[at[both]])
        code = np.unique(code, return_inverse=True)[1]
        pair = code[both] * len(code) + code[next_at[both]]
        at, code, span = at[both], pair, 2 * span
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats_of(texts: pa.Array) -> pa.StructArray:
    """Runs of each text, and its words without what runs repeat, joined by spaces."""
    lists = [(t.as_py() or b"").split() for t in texts]
    sizes = np.array([len(words) for words in lists], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    words = pa.array((w for words in lists for w in words), pa.large_binary())
    del lists
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = periodic_runs(numbers, np.repeat(np.arange(len(sizes)), sizes))
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(dropped[:-1]) == 0
    kept = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(keep)])[offsets], words.filter(pa.array(keep)))
    run_text = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    run_offsets = np.searchsorted(run_text, np.arange(len(sizes) + 1)).astype(np.int32)
    start = runs[:, 0] - offsets[run_text]
    entries = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    collapsed = pc.binary_join(kept, pa.scalar(b" ", pa.large_binary()))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(run_offsets, entries), collapsed.cast(pa.string())], ["runs", "collapsed"])


def word_repeats(text: Column) -> Column:
    """Periodic runs in a text, and the text without the repeated part of them.

    Words are what white space (space, tab to carriage return) separates. A run
    is a longest stretch of words whose smallest period repeats at least
    four times, over six words or more. Gives ``runs``, by start and period,
    each with ``start`` (word number from 0), ``length`` and ``period`` in words;
    and ``collapsed``, the words that no run holds after its first period,
    joined by spaces. A null or empty text has no runs and collapses to "".
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def repeats(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts, first, held = [], 0, 0
            for i, size in enumerate(pc.fill_null(pc.binary_length(batch), 0).to_pylist()):
                if held and held + size > PIECE_BYTES:
                    parts.append(repeats_of(batch[first:i]))
                    first, held = i, 0
                held += size
            yield pa.concat_arrays([*parts, repeats_of(batch[first:])])

    return repeats(text.cast("binary"))


def strongest(runs: Column) -> Column:
    """The run with the most periods, exactly compared; ties go to the smallest start, then period. Null if none."""
    def better(a: Column, b: Column) -> Column:
        gain = a["length"] * b["period"] - b["length"] * a["period"]
        return (gain > 0) | ((gain == 0) & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])))
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(run, best), run).otherwise(best))


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text.

    One row for each row of ``docs``: ``doc_id, n_runs, start, length, period,
    exponent_milli, runs_sha256, collapsed_sha256``. ``exponent_milli`` is the
    number of periods in thousandths, rounded down. Without a run these four are
    null. Null ids and repeated rows are kept; other columns play no part.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), word_repeats(F.col(text_col)).alias("found")).select("doc_id", "found.*")
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
