"""Text quality: a linear-chain conditional random field labels lines, their marginals score the document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most; those whose hashed ids come first.
TRAINING_DOCS = 5_000
#: Score from which a document counts as good.
GOOD = 0.3
BINS = 8
#: Byte kinds that are counted in a line: upper case, lower case or beyond ASCII, digits, blanks, full stops and commas, other signs.
BYTE_KIND = np.array([
    0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 or b >= 128 else 2 if 48 <= b <= 57 else 3 if b in b" \t\r\f\v\n"
    else 4 if b in b".," else 5 for b in range(256)
])


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each line of a text, one row a line, and the lines' lengths in bytes (1 at least)."""
    lines = text.encode("utf-8").split(b"\n")
    out = np.zeros((len(lines), 9))
    sizes = np.array([len(line) for line in lines])
    for i, line in enumerate(lines):
        words = line.split()
        kinds = np.bincount(BYTE_KIND[np.frombuffer(line, np.uint8)], minlength=6) / max(1, len(line))
        n = max(1, len(words))
        repeats = sum(a == b for a, b in zip(words, words[1:])) if len(set(words)) < n else 0
        out[i] = (*kinds, len(line) / n, np.log1p(len(words)), (n - len(set(words))) / n ** 1.25 + repeats / n)
    distinct = len(set(lines)) / len(lines)
    return np.column_stack([out, np.full(len(lines), distinct)]), np.maximum(sizes, 1)


@dataclass
class LineModel:
    """Weights of a two-state chain: 1 is a good line, 0 a bad one."""

    edges: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def codes(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Positions in ``weights`` that hold for each line: the bins of its own and both neighbours' measures."""
        own = np.stack([np.searchsorted(e, f) for e, f in zip(self.edges, features.T)], 1) + 1
        first = np.zeros(len(own), bool)
        first[starts] = True
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[first], after[np.roll(first, -1)] = 0, 0
        both = np.concatenate([own, before, after], 1)
        return both + np.arange(both.shape[1]) * (BINS + 1)

    def marginals(self, codes: np.ndarray, lengths: np.ndarray, weights=None) -> tuple[np.ndarray, np.ndarray | None]:
        """Chance of each line to be good, all chains side by side.

        With ``weights`` for the lines, also the expected weighted counts of the steps between states.
        """
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        own = np.column_stack([np.zeros(len(codes)), self.weights[codes].sum(1)])
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, len(active)):
            at = first[:active[t]] + t
            ahead[at] += np.logaddexp(*(ahead[at - 1, a, None] + self.steps[a] for a in (0, 1)))
        for t in range(len(active) - 1, 0, -1):
            at = first[:active[t]] + t
            behind[at - 1] = np.logaddexp(*((own[at, b] + behind[at, b])[:, None] + self.steps[:, b] for b in (0, 1)))
        both = ahead + behind
        total = np.logaddexp(both[:, 0], both[:, 1])
        good = np.exp(both[:, 1] - total)
        if weights is None:
            return good, None
        later = np.ones(len(codes), bool)
        later[first] = False
        at = np.flatnonzero(later)
        pairs = ahead[at - 1, :, None] + self.steps + (own[at] + behind[at])[:, None, :] - total[at, None, None]
        return good, np.einsum("n,nab->ab", weights[at], np.exp(pairs))

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance that a byte of a text lies in a good line: marginals weighted by line length."""
        if not texts:
            return np.zeros(0)
        features, sizes = zip(*map(line_features, texts))
        lengths = np.array([len(s) for s in sizes])
        starts = np.cumsum(lengths) - lengths
        good, _ = self.marginals(self.codes(np.concatenate(features), starts), lengths)
        weight = np.concatenate(sizes)
        return np.clip(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts), 0.0, 1.0)


def fit(texts: list[str], labels: np.ndarray, rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit a model to documents of known quality; all lines of a document bear its label.

    Maximises the penalised likelihood of the chains by adaptive gradient
    steps; documents of the rarer kind weigh more, by the root of how much
    rarer it is. Without any labelled document every score is 0.5.
    """
    features, _ = zip(*map(line_features, texts)) if texts else ((np.zeros((1, 10)),), None)
    lengths = np.array([len(f) for f in features])
    starts, flat = np.cumsum(lengths) - lengths, np.concatenate(features)
    edges = np.quantile(flat, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    model = LineModel(edges, np.zeros(3 * flat.shape[1] * (BINS + 1)), np.zeros((2, 2)))
    if not texts:
        return model
    codes, state = model.codes(flat, starts), np.repeat(labels, lengths)
    share = np.sqrt(len(texts) / 2 / np.maximum(1, np.where(labels > 0, labels.sum(), (1 - labels).sum())))
    weights = np.repeat(share, lengths)
    inner = (share * (lengths - 1)).sum()
    good = (share * labels * (lengths - 1)).sum()
    steps = np.array([[inner - good, 0.0], [0.0, good]])
    mean, square = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
    for turn in range(1, rounds + 1):
        chance, expected = model.marginals(codes, lengths, weights)
        pull = np.bincount(codes.ravel(), np.repeat(weights * (state - chance), codes.shape[1]), len(model.weights))
        slope = np.concatenate([pull, (steps - expected).ravel()]) / len(texts)
        slope -= decay * np.concatenate([model.weights, model.steps.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        model.weights = model.weights + move[:-4]
        model.steps = model.steps + move[-4:].reshape(2, 2)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one id in five, by the CRC-32 of its decimal digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS, id_col: str = "doc_id") -> LineModel:
    """Fit a model on at most ``most`` labelled documents that are not held out.

    The sample is what a hash of the id puts first, so it does not depend on
    the order of the tables. Labels that are null are left out.
    """
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull()).where(~held_out(F.col(id_col)))
        .select(F.col(id_col).alias("of"), "quality").orderBy(F.xxhash64("of"), "of").limit(most)
    )
    texts = docs.select(F.col(id_col).alias("id"), "text")
    rows = texts.join(F.broadcast(sample), F.col("id") == F.col("of")).select("of", "text", "quality").toPandas()
    rows = rows.sort_values("of")
    return fit(rows["text"].fillna("").tolist(), rows["quality"].to_numpy(float))


def scorer(model: LineModel):
    """Column function: the score of whole texts, 0 (bad) to 1 (good); a null text counts as an empty one."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [model.score([t.as_py() or "" for t in batch[i:i + 500]]) for i in range(0, len(batch), 500)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score
