"""Poisson-bootstrap totals as vectors: one row per group, from one pass over the rows.

Every replicate's total weight and weighted sums stand side by side in
arrays, next to those of the sample itself (number 0, where every row weighs
1). Means, ratios and regression slopes, their spread and the group's size all
follow from these arrays, so no other pass over the rows is needed, and none of
them is joined to its group's mean first: each task centres on the first row
it meets, and the small results are moved to a common origin when they merge.

Rows are summed up where they are. A task replaces a group's rows by totals
once it holds ``FOLD_ROWS`` of them and passes on fewer as they are. So what is
shuffled by group is a few rows per task and group, whatever the group's
size: a group with a third of all rows needs no special care, and thousands of
small groups do not blow up into thousands of vectors in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bootlane.functions.draws import key_string, row_hash_columns
from bootlane.operators.groups import as_list
from bootlane.operators.resample import fanout_partitions, np_poisson_weights

#: Rows of a group from which a task sends its totals instead of the rows.
FOLD_ROWS = 250
#: Numbers in the totals that a task keeps open, and rows that it holds back, at most.
MOST_NUMBERS = 8_000_000
MOST_ROWS = 500_000
#: Weights drawn at once; they fit a core's cache.
TILE_DRAWS = 100_000
#: Relative size below which a variance is rounding noise.
NOISE = 1e-12

Key = tuple
#: What tasks send: rows with their hash words, sign and values; or totals, with their origin as the values.
PART = "_a long, _c long, _sign double, _v array<double>, _t array<double>"
TOTALS = "origin array<double>, sums array<double>"


@dataclass
class Totals:
    """Weighted sums of a group's values for the sample and every replicate.

    ``sums`` has one row for the total weight, one for each value less its
    ``origin``, and one for each pair of values multiplied; one column for the
    sample, then one for each replicate. After the pair ``(i, i)``, a triple
    ``(i, i, i)`` adds the cubes of value ``i``.
    """

    origin: np.ndarray
    pairs: tuple[tuple[int, ...], ...]
    sums: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, c: np.ndarray, signs: np.ndarray, values: np.ndarray, pairs, numbers: np.ndarray) -> Totals:
        """Draw the weights of rows with the hash words ``a`` and ``c`` in the numbered replicates, and sum up."""
        origin = values[0].copy()
        d = values - origin
        terms = np.vstack([np.ones(len(d)), d.T, *(reduce(np.multiply, (d[:, i] for i in at)) for at in pairs)]) * signs
        sums = np.empty((len(terms), len(numbers) + 1))
        sums[:, 0], sums[:, 1:] = terms.sum(1), 0.0
        step = max(1, TILE_DRAWS // max(1, len(numbers)))
        for at in range(0, len(d), step):
            part = slice(at, at + step)
            sums[:, 1:] += terms[:, part] @ np_poisson_weights(a[part], c[part], numbers).astype(np.float64)
        return cls(origin, pairs, sums)

    def at(self, origin: np.ndarray) -> Totals:
        """The same totals about another origin."""
        shift = self.origin - origin
        if not shift.any():
            return self
        k, w = len(origin), self.sums[0]
        sums = self.sums.copy()
        sums[1:k + 1] += np.outer(shift, w)
        for row, (i, j, *cube) in enumerate(self.pairs, k + 1):
            if cube:
                squares = self.sums[k + 1 + self.pairs.index((i, i))]
                sums[row] += shift[i] * (3 * squares + shift[i] * (3 * self.sums[1 + i] + shift[i] * w))
                continue
            sums[row] += shift[i] * self.sums[1 + j] + shift[j] * self.sums[1 + i] + shift[i] * shift[j] * w
        return Totals(origin, self.pairs, sums)

    def __add__(self, other: Totals | None) -> Totals:
        return self if other is None else Totals(self.origin, self.pairs, self.sums + other.at(self.origin).sums)

    def mean(self, i: int = 0) -> np.ndarray:
        """Weighted means of value ``i``: the sample's, then each replicate's; NaN without any weight."""
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.origin[i] + self.sums[1 + i] / np.where(self.sums[0] > 0, self.sums[0], np.nan)


def mean_of(totals: Totals) -> np.ndarray:
    """The statistic of the mean; a constant group's is its value in every replicate that drew a row."""
    return totals.mean(0)


def grouped(batch: pa.RecordBatch, by: Sequence[str]) -> Iterator[tuple[Key, np.ndarray]]:
    """The groups of a batch in order of their first rows, each with its row numbers."""
    if not by or not batch.num_rows:
        if batch.num_rows:
            yield (), np.arange(batch.num_rows)
        return
    code = np.zeros(batch.num_rows, np.int64)
    for name in by:
        column = batch.column(name).dictionary_encode("encode")
        code = np.unique(code * (len(column.dictionary) + 1) + column.indices.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    rows = np.split(order, np.flatnonzero(np.diff(code[order])) + 1)
    for part in sorted(rows, key=lambda r: r[0]):
        yield tuple(batch.column(name)[int(part[0])].as_py() for name in by), part


def poisson_totals(
    rows: DataFrame, values: Sequence[str], key: Sequence[str], by: Sequence[str] = (), pairs: Sequence[tuple[int, int]] = (),
    replicates: int = 1000, seed: int = 42, sign: str | None = None, numbers: Callable[[Key], np.ndarray] | None = None,
    finish: Callable[[Totals], tuple] | None = None, columns: str = "",
) -> DataFrame:
    """Totals of ``values`` for each group: one row per group.

    ``key`` identifies a row; a replicate's weight depends on it and the seed
    alone, so a row weighs the same in every grouping. ``pairs`` names values
    by place whose products are summed up too. ``sign``, a column of 1 and -1,
    takes rows back that another row had put in. ``numbers`` gives the
    replicate numbers that a group needs, if not all groups need 1 to
    ``replicates``. Values must not be null.

    Returns ``*by, origin, sums``, with all rows of ``Totals.sums`` in one array;
    or, with ``finish``, the columns (DDL) that this makes of each group's totals.
    """
    by, pairs, k = as_list(by), tuple(pairs), len(values)
    all_numbers = np.arange(1, replicates + 1)
    wanted = numbers or (lambda _: all_numbers)
    a, c = row_hash_columns(key_string(as_list(key)), seed)
    base = rows.select(
        *by, a.alias("_a"), c.alias("_c"), F.col(sign).cast("double").alias("_sign") if sign else F.lit(1.0).alias("_sign"),
        *(F.col(v).cast("double").alias(f"_v{i}") for i, v in enumerate(values)),
    )
    groups = T.StructType([base.schema[name] for name in by])
    sent = T.StructType(groups.fields + T._parse_datatype_string(PART).fields)

    def total(key: Key, held: list[tuple[np.ndarray, ...]]) -> Totals:
        a, c, signs, v = (np.concatenate(x) for x in zip(*held))
        return Totals.of(a, c, signs, v, pairs, wanted(key))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[Key, Totals] = {}
        held: dict[Key, list] = {}
        count: dict[Key, int] = {}

        def send_totals():
            for key, t in totals.items():
                yield _table([(*key, None, None, None, t.origin, t.sums.reshape(-1))], sent)
            totals.clear()

        def send_rows():
            for key, parts in held.items():
                a, c, signs, v = (np.concatenate(x) for x in zip(*parts))
                yield _table([(*key, *row, None) for row in zip(a, c, signs, v)], sent)
            held.clear()
            count.clear()

        for batch in batches:
            arrays = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("_a", "_c", "_sign")]
            v = np.column_stack([batch.column(f"_v{i}").to_numpy(zero_copy_only=False) for i in range(k)])
            for key, at in grouped(batch, by):
                held.setdefault(key, []).append((*(x[at] for x in arrays), v[at]))
                count[key] = count.get(key, 0) + len(at)
                if count[key] >= FOLD_ROWS:
                    totals[key] = total(key, held.pop(key)) + totals.get(key)
                    del count[key]
            if sum(t.sums.size for t in totals.values()) > MOST_NUMBERS:
                yield from send_totals()
            if sum(count.values()) > MOST_ROWS:
                yield from send_rows()
        for key in [key for key in held if key in totals]:
            totals[key] = total(key, held.pop(key)) + totals[key]
        yield from send_totals()
        yield from send_rows()

    return _merged(base.mapInArrow(fold, sent), by, k, pairs, total, finish, columns)


def _table(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    fields = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows), fields)], schema=fields)


def _merged(parts: DataFrame, by: list[str], k: int, pairs: tuple, total: Callable[[Key, list], Totals] | None,
            finish: Callable[[Totals], tuple] | None, columns: str) -> DataFrame:
    """One row per group from parts: totals, or rows that ``total`` sums up. A task holds one group at a time."""
    out = T.StructType([parts.schema[name] for name in by] + T._parse_datatype_string(columns or TOTALS).fields)
    width = 1 + k + len(pairs)
    finish = finish or (lambda t: (t.origin, t.sums.reshape(-1)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, totals, held, done = None, None, [], []

        def result() -> tuple:
            return (*current, *finish(total(current, held) + totals if held else totals))

        for batch in batches:
            a, c, signs = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("_a", "_c", "_sign"))
            vectors = batch.column("_t").is_valid().to_numpy(zero_copy_only=False)
            for key, at in grouped(batch, by):
                if key != current:
                    if current is not None:
                        done.append(result())
                    current, totals, held = key, None, []
                if len(done) >= 64:
                    yield _table(done, out)
                    done = []
                plain = at[~vectors[at]]
                if len(plain):
                    v = batch.column("_v").take(pa.array(plain)).flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
                    held.append((a[plain].astype(np.int64), c[plain].astype(np.int64), signs[plain], v))
                    if sum(len(x[0]) for x in held) > MOST_ROWS:
                        totals, held = total(key, held) + totals, []
                for row in at[vectors[at]].tolist():
                    sums = batch.column("_t")[row].values.to_numpy().reshape(width, -1)
                    totals = Totals(batch.column("_v")[row].values.to_numpy(), pairs, sums) + totals
        if current is not None:
            done.append(result())
        if done:
            yield _table(done, out)

    placed = parts.repartition(fanout_partitions(parts.sparkSession), *by).sortWithinPartitions(*by) if by else parts.coalesce(1)
    return placed.mapInArrow(merge, out)


def merge_totals(parts: DataFrame, by: Sequence[str], values: int, pairs: Sequence[tuple[int, int]] = (),
                 finish: Callable[[Totals], tuple] | None = None, columns: str = "") -> DataFrame:
    """Add up the totals of smaller groups (``origin, sums``) to those of larger ones, named by ``by``.

    ``values`` and ``pairs`` are the number of values and the pairs that they were made with.
    """
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("_a", "long"), ("_c", "long"), ("_sign", "double"))]
    parts = parts.select(*by, *empty, F.col("origin").alias("_v"), F.col("sums").alias("_t"))
    return _merged(parts, as_list(by), values, tuple(pairs), None, finish, columns)


def poisson_statistic(
    rows: DataFrame, statistic: Callable[[Totals], np.ndarray], values: Sequence[str], key: Sequence[str], by: Sequence[str] = (), **how,
) -> DataFrame:
    """A statistic of each group and its bootstrap replicates: ``*by, n, estimate, replicates``.

    ``statistic`` makes one number of each column of ``Totals.sums``, NaN where
    it is not defined; such replicates are null.
    """

    def finish(totals: Totals) -> tuple:
        found = statistic(totals)
        numbers = [None if missing else x for x, missing in zip(found.tolist(), np.isnan(found).tolist())]
        return round(totals.sums[0, 0]), numbers[0], numbers[1:]

    return poisson_totals(rows, values, key, by, finish=finish, columns="n long, estimate double, replicates array<double>", **how)
