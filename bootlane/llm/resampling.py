"""Drawing documents that resemble a target text collection, by importance weights of hashed word n-grams."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlane.llm.common import stored
from bootlane.operators.index import global_position

BUCKETS = 10_000
#: Every byte as it counts in a word: digits, letters in lower case and all of a character beyond ASCII; others are blanks.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Thresholds that one count job tries: six halvings of the range at once.
THRESHOLDS = 63
LARGEST = (1 << 63) - 1


def ngram_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the hash bucket of every run of one, two or three consecutive words, repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    following = [b" " + w for w in words]
    single = list(map(crc32, words))
    double = list(map(crc32, following[1:], single))
    triple = list(map(crc32, following[2:], double))
    return len(words), np.array(single + double + triple, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str, name: str) -> DataFrame:
    """How many n-grams of all texts fall into each bucket that any falls into: ``bucket`` and the count ``name``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(ngram_buckets(text.as_py())[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    parts = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias(name))


def bucket_gains(corpus: DataFrame, target: DataFrame, text_col: str = "text") -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus, rounded down.

    Each bucket counts one n-gram more than it holds, so that none has a share of 0.
    """
    counts = bucket_counts(corpus, text_col, "s").join(bucket_counts(target, text_col, "t"), "bucket", "full")
    s, t = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_corpus, in_target in counts.collect():  # at most one row a bucket
        s[bucket], t[bucket] = in_corpus or 0, in_target or 0
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigher(gains: np.ndarray):
    """Column function of a binary text: its number of words, its number of n-grams and the sum of their gains."""

    @F.arrow_udf("words long, features long, weight long")
    def weigh(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in batch:
                words, buckets = ngram_buckets(text.as_py())
                rows.append((words, len(buckets), gains[buckets].sum()))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["words", "features", "weight"])

    return weigh


def first_rows(rows: DataFrame, keys: Sequence[str], k: int) -> Column:
    """A condition that holds for exactly the ``k`` rows of a stored table that come first in the order of ``keys``.

    Keys are whole numbers without nulls, and together tell all rows apart. One
    key after another, count jobs narrow down the value at which the k-th row
    stands; only rows tied in it go on to the next key. No row is sorted or moved.
    """
    before, tied = F.lit(False), F.lit(True)
    for key in keys:
        if k <= 0:
            return before
        at = F.col(key)
        low, high, n = rows.where(tied).agg(F.min(at), F.max(at), F.count("*")).first()
        if n <= k:
            break
        while low < high:
            marks = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)})
            counts = list(rows.where(tied).agg(*(F.count_if(at <= mark) for mark in marks)).first())
            place = bisect_left(counts, k)
            low, high = marks[place - 1] + 1 if place else low, marks[place] if place < len(marks) else high
        k -= rows.where(tied & (at < low)).count()
        before, tied = before | (tied & (at < low)), tied & (at == low)
    return before | tied


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents without replacement, likelier the more they resemble ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for each row of
    ``docs``. Features are runs of one to three words, hashed into buckets;
    ``weight`` adds up their log ratios (thousandths) of target to corpus. The
    score adds noise keyed by ``seed`` and id, so that the highest scores are a
    weighted draw. Ranks count the drawn rows from 1, ties by id; others have
    none, and documents with fewer than ``least_words`` words are never drawn.

    A null or empty text has no features and weight 0. A null id is hashed as an
    empty one and comes last among ties. Rows with equal ids are documents of
    their own. Empty tables give no rows or, for the target, even weights. Other
    columns play no part.
    """
    measured = weigher(bucket_gains(docs, target, text_col))
    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = docs.select(F.col(id_col).alias("doc_id"), measured(F.col(text_col).cast("binary")).alias("m"), draw.alias("draw")).select(
        "doc_id", F.col("m.words").alias("words"), F.col("m.features").alias("n_features"), F.col("m.weight").alias("weight"),
        (F.col("m.weight") + F.floor(-1000 * F.log(-F.log("draw")))).alias("score"),
    )
    scored = stored(
        scored.withColumn("falling", -F.col("score")).withColumn("id_order", F.coalesce(F.col("doc_id"), F.lit(LARGEST)))
        .withColumn("row", F.monotonically_increasing_id()), "scores",
    )
    able = F.col("words") >= least_words
    drawn = able & first_rows(scored.where(able), ["falling", "id_order", "row"], scored.where(able).count() * percent // 100)
    result = ["doc_id", "n_features", "weight", "score", "rank"]
    ranked = global_position(scored.where(drawn), ["falling", "id_order", "row"], "rank")
    return ranked.select(result).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(result))
