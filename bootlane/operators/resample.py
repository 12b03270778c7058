"""Resampling operators: Poisson weights and classic draws with replacement.

Both produce the same thing, one row of moment sums per group and replicate
``(*by, b, W, S1, S2)`` with ``W`` the replicate size and ``S1``, ``S2`` the
weighted sums of the centred values ``d = x - m`` and ``d^2``.  Every
bootstrap interval is derived from that table, so several methods share a
single pass over the data.

Poisson resampling (the default) gives each (row, replicate) pair an
independent Poisson(1) weight.  Rows are hash-partitioned on their row hash
so that the B-fold fan-out is spread evenly over the cluster whatever the
group sizes, the replicate axis is a constant array exploded on every row,
and the partial aggregate runs in the same stage, so each task sends only
(groups x B) rows to the shuffle.  The n x B rows exist only inside one
codegen stage and are never stored or shuffled.

Classic resampling draws exactly n rows with replacement per replicate.  It
is done exactly, without a join of n x B draws to the data: rows are split
into hash blocks of bounded size, each replicate's n draws are first split
between the blocks by a tree of binomial draws, and each block
then draws its share uniformly among its own rows.  Blocks are processed in
parallel, with NumPy inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bootlane.functions.draws import key_string, poisson_weight, row_hash_columns, with_uniform
from bootlane.operators.groups import clean_measure, join_on_groups, sample_stats
from bootlane.session import written

DEFAULT_BLOCK_ROWS = 5000


def fanout_partitions(spark: SparkSession, partitions: int | None = None) -> int:
    """Number of tasks for the B-fold fan-out: a few per core, or as given."""
    if partitions:
        return int(partitions)
    return max(8, spark.sparkContext.defaultParallelism * 3)


def replicate_axis(replicates: int):
    """Replicate numbers 1 .. B for every row, as a generator inside the row's stage.

    A constant array exploded in place keeps the fan-out, the weights and the
    partial aggregate in one whole-stage-codegen span.  (A cross join with a
    broadcast range would let the optimizer push the weight filter into the
    join condition, which is evaluated row by row outside codegen.)
    """
    return F.explode(F.sequence(F.lit(1).cast("long"), F.lit(int(replicates)).cast("long")))


def prepare(df: DataFrame, value, key: Sequence[str], by: Sequence[str], seed: int) -> tuple[DataFrame, DataFrame]:
    """Clean rows with their row hash, and per-group sample statistics.

    Returns ``(rows, stats)``: rows hold ``*by, _key, _a, _c, _x, _d`` where
    ``_d`` is the value centred on its group mean and ``_n`` the group size; stats hold
    ``*by, n, m, s, xmin, xmax``.  Centring keeps the replicate variances
    exact when the data carry a large offset.
    """
    by = list(by)
    key = list(key)
    keyed = df.withColumn("_key", key_string(key))
    clean = clean_measure(keyed, value, by, keep=["_key"])
    a, c = row_hash_columns(F.col("_key"), seed)
    clean = clean.withColumn("_a", a).withColumn("_c", c)
    stats = sample_stats(clean, by)
    if by:
        # Stored, a few groups have a known small size and are broadcast; else one task would sort a whole group's rows.
        stats = written(stats, "group-stats")
    rows = join_on_groups(clean, stats.select(*by, "m", F.col("n").alias("_n")), by)
    rows = rows.withColumn("_d", F.col("_x") - F.col("m")).drop("m")
    return rows, stats


DRAWS_PER_UNIT = 2_000_000


def spread_for_fanout(rows: DataFrame, by: Sequence[str], replicates: int, n_tasks: int,
                      colocate_groups: bool = False) -> DataFrame:
    """Hash-partition rows for the fan-out so that work is even and partial sums are few.

    Each group is cut into ``ceil(n * B / DRAWS_PER_UNIT)`` salted units by
    its row hash, and rows are partitioned on (group, unit).  A small group
    stays whole in one task and sends one partial row per replicate; a hot
    group, even one holding a third of the table, is spread over many tasks.
    Without groups, rows are spread by their row hash alone.
    """
    by = list(by)
    cols = [*by, "_a", "_c", "_d"]
    if not by:
        return rows.select(*cols).repartition(n_tasks, "_a", "_c")
    if colocate_groups:
        return rows.select(*cols).repartition(n_tasks, *by)
    units = F.greatest(F.lit(1).cast("long"),
                       F.ceil(F.col("_n").cast("double") * F.lit(float(replicates)) / F.lit(float(DRAWS_PER_UNIT))))
    salted = rows.select(*cols, F.pmod(F.col("_a"), units).alias("_unit"))
    return salted.repartition(n_tasks, *by, "_unit").drop("_unit")


def poisson_sums(rows: DataFrame, by: Sequence[str], replicates: int, partitions: int | None = None,
                 colocate_groups: bool = False) -> DataFrame:
    """Moment sums per group and Poisson replicate b = 1 .. replicates.

    Every (group, b) pair has a row; W = 0 marks an empty replicate.

    Rows are spread over the fan-out tasks by ``spread_for_fanout``: a hot
    group is split evenly, a small one stays whole.  With ``colocate_groups``
    every group is kept whole in one task.
    """
    by = list(by)
    n_tasks = fanout_partitions(rows.sparkSession, partitions)
    base = spread_for_fanout(rows, by, replicates, n_tasks, colocate_groups)
    fan = with_uniform(base.withColumn("b", replicate_axis(replicates)), "_a", "_c", "b")
    # No filter on zero weights: the optimizer would push it below the mixing
    # projections and inline the whole chain into the predicate.  Zero
    # weights add nothing to the sums, and every (group, b) keeps its row.
    fan = fan.select(*by, "b", poisson_weight(F.col("_u")).alias("_w"), "_d")
    wd = F.col("_w") * F.col("_d")
    return fan.groupBy(*by, "b").agg(
        F.sum("_w").alias("W"),
        F.sum(wd).alias("S1"),
        F.sum(wd * F.col("_d")).alias("S2"),
    )


def poisson_weights(rows: DataFrame, replicates: int, partitions: int | None = None) -> DataFrame:
    """Every (row, replicate) pair with its Poisson weight, zeros included.

    Only for diagnostics of the weights themselves; the interval jobs never
    materialise this table.
    """
    spark = rows.sparkSession
    n_tasks = fanout_partitions(spark, partitions)
    fan = with_uniform(rows.repartition(n_tasks, "_a", "_c").withColumn("b", replicate_axis(replicates)),
                       "_a", "_c", "b")
    return fan.withColumn("weight", poisson_weight(F.col("_u"))).drop("_u")


# ------------------------------------------------------------------ classic


def _group_hash(by: Sequence[str]):
    if not by:
        return F.lit(0).cast("long")
    return F.xxhash64(key_string(list(by)))


def assign_blocks(rows: DataFrame, by: Sequence[str], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Attach ``_blk`` (one of ``_blocks`` hash blocks of about ``block_rows`` rows in the group) and ``_gh`` (a group hash)."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(block_rows))))
    return rows.withColumn("_blocks", blocks).withColumn("_blk", F.pmod("_a", "_blocks")).withColumn("_gh", _group_hash(by))


def _seed_words(*values: int) -> list[int]:
    words = []
    for v in values:
        v = int(v) & 0xFFFFFFFFFFFFFFFF
        words.extend([v & 0xFFFFFFFF, v >> 32])
    return words


def block_totals(blocked: DataFrame, by: Sequence[str], replicates: int, seed: int) -> DataFrame:
    """Draws per (group, block, replicate): ``*by, _blk, b, _draws``.

    For each group and replicate they follow Multinomial(n, size_k / n), which
    is how n uniform draws over the group's rows fall into its blocks. A
    binary tree over the blocks splits them: each node passes on a binomial
    share of its draws to its left half. A node's random numbers depend on the
    seed and the node alone, so every block walks down its own path from the root
    and finds the same counts as its neighbours. No task sees more than one block
    at a time, however many a group has.
    """
    by = list(by)
    block = [*by, "_gh", "_blk"]
    sizes = blocked.groupBy(*block).agg(F.count(F.lit(1)).alias("_size"), F.first("_blocks").alias("_blocks"))
    # Level j joins blocks that agree in all but their last j bits; the root is the last level with two halves.
    levels = F.when(F.col("_blocks") > 1, F.sequence(F.lit(1), F.length(F.bin(F.col("_blocks") - 1))))
    sizes = sizes.withColumn("_level", F.explode_outer(levels))
    node = [*by, "_gh", "_level", "_node"]
    leaves = sizes.withColumn("_node", F.expr("shiftright(_blk, _level)")).withColumn("_right", F.expr("shiftright(_blk, _level - 1) & 1"))
    nodes = leaves.where("_level IS NOT NULL").groupBy(*node).agg(
        F.sum("_size").alias("_all"), F.sum(F.when(F.col("_right") == 0, F.col("_size")).otherwise(0)).alias("_left"))
    step = F.struct("_level", "_node", "_right", "_all", "_left")
    # A block is few bytes but many draws, so the number of tasks is given here too.
    steps = join_on_groups(leaves, nodes, node, "left").repartition(fanout_partitions(blocked.sparkSession), *block)
    paths = steps.groupBy(*block).agg(
        F.first("_size").alias("_size"), F.sort_array(F.collect_list(F.when(F.col("_level").isNotNull(), step)), asc=False).alias("_path"))

    @F.arrow_udf("array<long>")
    def draws(groups, sizes, paths):
        import pyarrow as pa
        out = []
        for group, size, path in zip(groups.to_pylist(), sizes.to_pylist(), paths.to_pylist()):
            counts = np.full(replicates, path[0]["_all"] if path else size)
            for at in path:
                rng = np.random.default_rng(_seed_words(seed, group, at["_level"], at["_node"], 1))
                left = rng.binomial(counts, at["_left"] / at["_all"])
                counts = counts - left if at["_right"] else left
            out.append(counts)
        return pa.array(out, pa.list_(pa.int64()))

    found = paths.select(*by, "_blk", F.posexplode(draws("_gh", "_size", "_path")).alias("b", "_draws"))
    return found.withColumn("b", (F.col("b") + 1).cast("long"))


def _block_draws(pdf_rows: pd.DataFrame, pdf_tot: pd.DataFrame, seed: int):
    """Shared part of the per-block work: sorted rows and the drawn positions.

    Yields ``(b, positions)`` for each replicate, positions indexing the rows
    sorted by row key.
    """
    rows = pdf_rows.sort_values("_key", kind="stable").reset_index(drop=True)
    tot = pdf_tot.sort_values("b", kind="stable")
    gh = int(rows["_gh"].iloc[0])
    blk = int(rows["_blk"].iloc[0])
    rng = np.random.default_rng(_seed_words(seed, gh, blk, 2))
    size = len(rows)
    return rows, tot["b"].to_numpy(dtype=np.int64), tot["_draws"].to_numpy(dtype=np.int64), rng, size


def _cogroup(blocked: DataFrame, totals: DataFrame, by: Sequence[str]):
    by = list(by)
    keys = by + ["_gh", "_blk"]
    tot = totals.withColumn("_gh", _group_hash(by))
    # Both sides get an explicit partition count: the blocks are small in bytes
    # but each carries B times its size in draws, and adaptive execution would
    # otherwise coalesce them into a few tasks by their byte size.
    n_tasks = fanout_partitions(blocked.sparkSession)
    left = blocked.repartition(n_tasks, *keys)
    # The totals side gets its own key names: both sides stem from the same
    # rows, and shared column identities would make the co-grouping ambiguous.
    renamed = [f"_t{i}" for i in range(len(keys))]
    right = tot.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "b", "_draws") \
        .repartition(n_tasks, *renamed)
    return left.groupBy(*keys).cogroup(right.groupBy(*renamed))


def pure_sums(blocked: DataFrame, totals: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Moment sums per group and classic replicate, from the blocked rows and their totals."""
    by = list(by)
    out_fields = [f for f in blocked.schema.fields if f.name in by] + [
        T.StructField("b", T.LongType()),
        T.StructField("W", T.LongType()),
        T.StructField("S1", T.DoubleType()),
        T.StructField("S2", T.DoubleType()),
    ]
    schema = T.StructType(out_fields)

    def per_block(pdf_rows: pd.DataFrame, pdf_tot: pd.DataFrame) -> pd.DataFrame:
        if len(pdf_rows) == 0 or len(pdf_tot) == 0:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in out_fields})
        rows, reps, draws, rng, size = _block_draws(pdf_rows, pdf_tot, seed)
        d = rows["_d"].to_numpy(dtype=np.float64)
        s1 = np.zeros(len(reps))
        s2 = np.zeros(len(reps))
        step = max(1, 20_000_000 // max(1, size))
        for lo in range(0, len(reps), step):
            hi = min(len(reps), lo + step)
            cnt = draws[lo:hi]
            pos = rng.integers(0, size, int(cnt.sum()))
            owner = np.repeat(np.arange(hi - lo), cnt)
            vals = d[pos]
            s1[lo:hi] = np.bincount(owner, weights=vals, minlength=hi - lo)
            s2[lo:hi] = np.bincount(owner, weights=vals * vals, minlength=hi - lo)
        out = {c: np.repeat(rows[c].iloc[0], len(reps)) for c in by}
        out.update({"b": reps, "W": draws, "S1": s1, "S2": s2})
        frame = pd.DataFrame(out)
        return frame

    blocked_cols = blocked.select(*by, "_gh", "_blk", "_key", "_d")
    parts = _cogroup(blocked_cols, totals, by).applyInPandas(per_block, schema=schema)
    return parts.groupBy(*by, "b").agg(
        F.sum("W").alias("W"), F.sum("S1").alias("S1"), F.sum("S2").alias("S2")
    )


def pure_draw_counts(blocked: DataFrame, totals: DataFrame, by: Sequence[str], seed: int,
                     carry: Sequence[str]) -> DataFrame:
    """Per input row: how often it was drawn over all classic replicates (0 included)."""
    by = list(by)
    carry = [c for c in carry if c not in by]
    fields = {f.name: f for f in blocked.schema.fields}
    schema = T.StructType([fields[c] for c in by] + [fields[c] for c in carry]
                          + [T.StructField("draws", T.LongType())])

    def per_block(pdf_rows: pd.DataFrame, pdf_tot: pd.DataFrame) -> pd.DataFrame:
        if len(pdf_rows) == 0:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in schema.fields})
        rows, reps, draws, rng, size = _block_draws(pdf_rows, pdf_tot, seed)
        counts = np.zeros(size, dtype=np.int64)
        for cnt in draws:
            if cnt:
                counts += np.bincount(rng.integers(0, size, int(cnt)), minlength=size)
        out = rows[by + carry].copy()
        out["draws"] = counts
        return out

    internal = ["_gh", "_blk", "_key", "_d"]
    cols = blocked.select(*by, *carry, *[c for c in internal if c not in carry])
    return _cogroup(cols, totals, by).applyInPandas(per_block, schema=schema)


def pure_frequencies(blocked: DataFrame, totals: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Per (group, replicate, drawn row): the value and how often it was drawn.

    This is each classic replicate in compressed form, for statistics that
    are not built from moment sums (a median, a trimmed mean).
    """
    by = list(by)
    fields = [f for f in blocked.schema.fields if f.name in by] + [
        T.StructField("b", T.LongType()),
        T.StructField("_key", T.StringType()),
        T.StructField("_x", T.DoubleType()),
        T.StructField("_freq", T.LongType()),
    ]
    schema = T.StructType(fields)

    def per_block(pdf_rows: pd.DataFrame, pdf_tot: pd.DataFrame) -> pd.DataFrame:
        if len(pdf_rows) == 0 or len(pdf_tot) == 0:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in fields})
        rows, reps, draws, rng, size = _block_draws(pdf_rows, pdf_tot, seed)
        pieces = []
        x = rows["_x"].to_numpy(dtype=np.float64)
        keys = rows["_key"].to_numpy()
        for b, cnt in zip(reps, draws):
            if not cnt:
                continue
            c = np.bincount(rng.integers(0, size, int(cnt)), minlength=size)
            nz = np.nonzero(c)[0]
            piece = {k: np.repeat(rows[k].iloc[0], len(nz)) for k in by}
            piece.update({"b": np.full(len(nz), b, dtype=np.int64), "_key": keys[nz], "_x": x[nz], "_freq": c[nz]})
            pieces.append(pd.DataFrame(piece))
        if not pieces:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in fields})
        return pd.concat(pieces, ignore_index=True)

    cols = blocked.select(*by, "_gh", "_blk", "_key", "_x", "_d")
    return _cogroup(cols, totals, by).applyInPandas(per_block, schema=schema)


def classic_setup(df: DataFrame, value, key: Sequence[str], by: Sequence[str], replicates: int, seed: int,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows in hash blocks, the per-block totals of each replicate, and group stats."""
    rows, stats = prepare(df, value, key, by, seed)
    blocked = assign_blocks(rows, by, block_rows)
    totals = block_totals(blocked, by, replicates, seed)
    return blocked, totals, stats


def replicate_sums(df: DataFrame, value, key: Sequence[str], by: Sequence[str] = (), kind: str = "poisson",
                   replicates: int = 1000, seed: int = 42, partitions: int | None = None,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """``(sums, stats)`` for either resampling kind; see the module docstring."""
    by = list(by)
    if kind == "poisson":
        rows, stats = prepare(df, value, key, by, seed)
        return poisson_sums(rows, by, replicates, partitions), stats
    if kind == "pure":
        blocked, totals, stats = classic_setup(df, value, key, by, replicates, seed, block_rows)
        return pure_sums(blocked, totals, by, seed), stats
    raise ValueError(f"unknown resampling kind {kind!r}; use 'poisson' or 'pure'")


def pure_draw_rows(blocked: DataFrame, totals: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Every classic draw as a row: ``*by, b, _blk, _local, _key``.

    ``_local`` numbers the draws of one replicate within one block from 0;
    ``_key`` names the drawn row.  For small replicate counts (one resample
    kept as a table), where the draws themselves are the output.
    """
    by = list(by)
    fields = [f for f in blocked.schema.fields if f.name in by] + [
        T.StructField("b", T.LongType()),
        T.StructField("_blk", T.LongType()),
        T.StructField("_local", T.LongType()),
        T.StructField("_key", T.StringType()),
    ]
    schema = T.StructType(fields)

    def per_block(pdf_rows: pd.DataFrame, pdf_tot: pd.DataFrame) -> pd.DataFrame:
        if len(pdf_rows) == 0 or len(pdf_tot) == 0:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in fields})
        rows, reps, draws, rng, size = _block_draws(pdf_rows, pdf_tot, seed)
        keys = rows["_key"].to_numpy()
        blk = int(rows["_blk"].iloc[0])
        pieces = []
        for b, cnt in zip(reps, draws):
            if not cnt:
                continue
            pos = rng.integers(0, size, int(cnt))
            piece = {k: np.repeat(rows[k].iloc[0], int(cnt)) for k in by}
            piece.update({"b": np.full(int(cnt), b, dtype=np.int64), "_blk": np.full(int(cnt), blk, dtype=np.int64),
                          "_local": np.arange(int(cnt), dtype=np.int64), "_key": keys[pos]})
            pieces.append(pd.DataFrame(piece))
        if not pieces:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in fields})
        return pd.concat(pieces, ignore_index=True)

    cols = blocked.select(*by, "_gh", "_blk", "_key", "_d")
    return _cogroup(cols, totals, by).applyInPandas(per_block, schema=schema)


# ------------------------------------------------------- vectorised fan-out


def _poisson_thresholds():
    from bootlane.functions.draws import poisson1_cdf
    return np.asarray(poisson1_cdf(), dtype=np.float64)


def np_uniform(a: np.ndarray, c: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The keyed uniform of ``with_uniform`` for every (row, replicate): rows x len(b).

    The same 32-bit integer steps and the same floating-point division, so the
    values are bit-identical to the column expression.
    """
    from bootlane.functions.draws import MASK32, MIX, STEP, TWO32
    a = a.astype(np.uint64)[:, None]
    c = c.astype(np.uint64)[:, None]
    x = (a + b.astype(np.uint64)[None, :] * np.uint64(STEP)) & np.uint64(MASK32)
    x = (((x ^ (x >> np.uint64(16))) * np.uint64(MIX)) & np.uint64(MASK32)) ^ c
    x = ((x ^ (x >> np.uint64(16))) * np.uint64(MIX)) & np.uint64(MASK32)
    x = x ^ (x >> np.uint64(16))
    return (x.astype(np.float64) + 0.5) / TWO32


def np_poisson_weights(a: np.ndarray, c: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Poisson(1) weights for every (row, replicate), equal to ``poisson_weight`` of the same draw.

    The same mixing as ``np_uniform``, in 32-bit words that wrap around by
    themselves, compared with whole-number thresholds: many times faster.
    """
    from bootlane.functions.draws import MIX, STEP
    x = a.astype(np.uint32)[:, None] + b.astype(np.uint32)[None, :] * np.uint32(STEP)
    x ^= x >> np.uint32(16)
    x *= np.uint32(MIX)
    x ^= c.astype(np.uint32)[:, None]
    x ^= x >> np.uint32(16)
    x *= np.uint32(MIX)
    x ^= x >> np.uint32(16)
    weights = np.zeros(x.shape, np.uint8)
    for threshold in _word_thresholds():
        weights += x >= threshold
    return weights


def _word_thresholds() -> list[np.uint32]:
    """The least 32-bit words whose uniform draw reaches each cumulative probability; words beyond 32 bits are none."""
    from bootlane.functions.draws import TWO32
    words = np.ceil(_poisson_thresholds() * TWO32 - 0.5)
    return [np.uint32(w) for w in words if w < TWO32]


def poisson_sums_vectorised(rows: DataFrame, by: Sequence[str], replicates: int, partitions: int | None = None,
                            colocate_groups: bool = False, chunk_draws: int = 4_000_000,
                            max_open_sums: int = 4_000_000) -> DataFrame:
    """The same sums as ``poisson_sums``, with the fan-out done on Arrow batches in NumPy.

    Spark still spreads the rows, runs one Python task per partition and
    shuffles only the (groups x B) partial sums per task; inside a task,
    each chunk of rows becomes a rows x B weight matrix whose sums are two
    matrix-vector products, instead of B hash-aggregate updates per row.
    The weights are bit-identical to the column version.  A task keeps
    running sums for at most ``max_open_sums`` (group, replicate) pairs and
    emits them early when it meets more groups, so memory stays bounded
    however many groups a partition holds; the final aggregate merges them.
    """
    import pyarrow as pa

    by = list(by)
    n_tasks = fanout_partitions(rows.sparkSession, partitions)
    base = spread_for_fanout(rows, by, replicates, n_tasks, colocate_groups)
    in_fields = {f.name: f for f in base.schema.fields}
    out_schema = T.StructType([in_fields[k] for k in by] + [
        T.StructField("b", T.LongType()), T.StructField("W", T.LongType()),
        T.StructField("S1", T.DoubleType()), T.StructField("S2", T.DoubleType())])
    B = int(replicates)
    reps = np.arange(1, B + 1, dtype=np.int64)
    rows_per_chunk = max(1, chunk_draws // B)

    def group_codes(batch):
        if not by:
            return np.zeros(batch.num_rows, dtype=np.int64)
        codes = []
        for k in by:
            enc = batch.column(k).dictionary_encode()
            idx = enc.indices.to_numpy(zero_copy_only=False)
            idx = np.where(enc.indices.is_null().to_numpy(zero_copy_only=False), -1, idx).astype(np.int64)
            codes.append(idx)
        stacked = np.stack(codes, axis=1)
        _, inverse = np.unique(stacked, axis=0, return_inverse=True)
        return inverse.reshape(-1)

    max_groups = max(1, max_open_sums // B)

    def emit(acc, first):
        for gkey, (w_sum, s1, s2) in acc.items():
            cols = [arr.take(pa.array(np.zeros(B, dtype=np.int64))) for arr in first[gkey]]
            arrays = cols + [pa.array(reps), pa.array(w_sum), pa.array(s1), pa.array(s2)]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema_arrow)

    def fan_out(batches):
        acc = {}
        first = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            codes = group_codes(batch)
            a = batch.column("_a").to_numpy(zero_copy_only=False)
            c = batch.column("_c").to_numpy(zero_copy_only=False)
            d = batch.column("_d").to_numpy(zero_copy_only=False).astype(np.float64)
            keys = [batch.column(k) for k in by]
            for g in np.unique(codes):
                sel = np.nonzero(codes == g)[0]
                gkey = tuple(col[int(sel[0])].as_py() for col in keys)
                if gkey not in acc:
                    if len(acc) >= max_groups:
                        yield from emit(acc, first)
                        acc, first = {}, {}
                    acc[gkey] = [np.zeros(B, dtype=np.int64), np.zeros(B), np.zeros(B)]
                    first[gkey] = [col.take(pa.array([int(sel[0])])) for col in keys]
                w_sum, s1, s2 = acc[gkey]
                for lo in range(0, len(sel), rows_per_chunk):
                    part = sel[lo:lo + rows_per_chunk]
                    w = np_poisson_weights(a[part], c[part], reps)
                    dp = d[part]
                    w_sum += w.sum(axis=0, dtype=np.int64)
                    wf = w.astype(np.float64)
                    s1 += dp @ wf
                    s2 += (dp * dp) @ wf
        yield from emit(acc, first)

    from pyspark.sql.pandas.types import to_arrow_schema
    out_schema_arrow = to_arrow_schema(out_schema)
    partial = base.mapInArrow(fan_out, out_schema)
    return partial.groupBy(*by, "b").agg(F.sum("W").alias("W"), F.sum("S1").alias("S1"), F.sum("S2").alias("S2"))
