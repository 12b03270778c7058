"""Language of a text, by comparing bundles of random letter vectors with one bundle per known language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components of every vector.
SIZE = 1_024
#: Characters looked at together; a longer text is looked at alone.
PIECE_CHARS = 400_000
#: Languages that a model may know. Its prototypes are sent to every task, 4 kB for each.
MOST_LANGUAGES = 2_000
UNKNOWN = "und"


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A fixed random vector of 1 and -1 for each character, the same on every machine."""
    x = letters.astype(np.uint64)[:, None] * np.uint64(SIZE) + np.arange(SIZE, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return 1 - 2 * ((x >> np.uint64(40)) & np.uint64(1)).astype(np.int8)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and each value's place among them; fast where values are small."""
    most = int(values.max(initial=0))
    if most > 1 << 22:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(most + 1, np.int64)
    seen[values] = 1
    distinct = np.flatnonzero(seen)
    seen[distinct] = np.arange(len(distinct))
    return distinct, seen[values]


def bundles(texts: list[str], groups: np.ndarray, n: int) -> np.ndarray:
    """The sum of the vectors of all runs of three characters, for each of ``n`` groups of texts.

    A run's vector binds its letters' vectors by multiplying them, each permuted by its place.
    """
    chars = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(t) + 2 for t in texts])
    letters, code = numbered(chars)
    runs = (code[:-2] * len(letters) + code[1:-1]) * len(letters) + code[2:]
    inside = np.ones(len(chars), bool)
    ends = np.cumsum(sizes)
    inside[ends - 1] = inside[ends - 2] = False
    group = np.repeat(groups, sizes)[inside]
    distinct, which = numbered(runs[inside[:-2]])
    vectors = letter_vectors(letters)
    first, middle, last = distinct // len(letters) ** 2, distinct // len(letters) % len(letters), distinct % len(letters)
    total = np.zeros((n, SIZE), np.float32)
    for at in range(0, len(distinct), 4_096):
        part = slice(at, at + 4_096)
        bound = np.roll(vectors, 2, 1)[first[part]] * np.roll(vectors, 1, 1)[middle[part]] * vectors[last[part]]
        here = (which >= at) & (which < at + 4_096)
        counts = np.bincount(group[here] * 4_096 + which[here] - at, minlength=n * 4_096).reshape(n, 4_096)
        total += counts[:, :len(bound)].astype(np.float32) @ bound.astype(np.float32)
    return total


def pieces(texts: list[str]) -> Iterator[slice]:
    """Stretches of ``texts`` with a bounded number of characters."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > PIECE_CHARS:
            yield slice(first, i)
            first, held = i, 0
        held += len(text)
    if texts:
        yield slice(first, len(texts))


def letters_only(text: Column) -> Column:
    """A text in lower case with one space for whatever stands between letters; empty if null."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))


@dataclass
class LanguageModel:
    """One vector of length 1 for each language; what all languages have in common is taken out."""

    names: list[str]
    common: np.ndarray
    prototypes: np.ndarray

    def cosines(self, vectors: np.ndarray) -> np.ndarray:
        """Cosines of text vectors with all prototypes, one row a text."""
        own = unit(unit(vectors) - self.common)
        return own @ self.prototypes.T


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Bundle all texts of each language into its prototype. Rows without a language or without letters teach nothing.

    Tasks send one vector for each language they meet. More than
    ``MOST_LANGUAGES`` languages are an error, as prototypes go to every task.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).dictionary_encode()
            names, groups = langs.dictionary, langs.indices.to_numpy()
            total = np.zeros((len(names), SIZE))
            for piece in pieces(texts):
                total += bundles(texts[piece], groups[piece], len(names))
            yield pa.RecordBatch.from_arrays([names, pa.array(list(total), pa.list_(pa.float64()))], ["lang", "bundle"])

    known = docs.where(F.col(lang_col).isNotNull()).select(letters_only(F.col(text_col)).alias("text"), F.col(lang_col).alias("lang"))
    sums = (
        known.where(F.col("text") != "").mapInArrow(learn, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle").alias("place", "part")).groupBy("lang", "place").agg(F.sum("part").alias("part"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "part"))).alias("parts"))
        .select("lang", F.col("parts.part").alias("bundle")).orderBy("lang")
    )
    rows = sums.limit(MOST_LANGUAGES + 1).collect()
    if len(rows) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in column {lang_col}")
    prototypes = unit(np.array([r.bundle for r in rows]).reshape(-1, SIZE))
    common = prototypes.mean(0) if len(rows) > 1 else np.zeros(SIZE)
    return LanguageModel([r.lang for r in rows], common, unit(prototypes - common))


def language_of(model: LanguageModel):
    """Column function: ``lang``, the language whose prototype is closest to a text, and ``score``, their cosine (0 at least).

    A text that is null or has no letter is ``und`` with score 0, and so is any text if the model knows no language.
    """

    @F.arrow_udf("lang string, score double")
    def closest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = batch.to_pylist()
            best, score = np.zeros(len(rows), np.int64), np.zeros(len(rows))
            for piece in pieces(rows) if model.names else ():
                part = rows[piece]
                for at in range(0, len(part), 64):
                    some = part[at:at + 64]
                    cosines = model.cosines(bundles(some, np.arange(len(some)), len(some)))
                    place = slice(piece.start + at, piece.start + at + len(some))
                    best[place], score[place] = cosines.argmax(1), cosines.max(1)
            langs = [model.names[b] if t and model.names else UNKNOWN for t, b in zip(rows, best)]
            yield pa.StructArray.from_arrays([
                pa.array(langs, pa.string()), pa.array(np.where([lang != UNKNOWN for lang in langs], np.clip(score, 0, 1), 0.0)),
            ], ["lang", "score"])

    def of(text: Column | str) -> Column:
        letters = letters_only(F.col(text) if isinstance(text, str) else text)
        return closest(F.when(letters.rlike(r"\p{L}"), letters).otherwise(""))

    return of
