"""Documents that share most of their word n-grams, joined through prefix trees."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bootlane.llm.common import components, stored
from bootlane.llm.unions import Unions

#: Documents whose trees are built together, and members of a large cluster that all of its blocks get.
BLOCK_ROWS, PIVOTS = 256, 8
#: Entries after which the cache of word hashes starts afresh.
CACHE_ENTRIES = 200_000
#: Ratio of a size class's bounds; sets of one class are cut alike.
CLASS_RATIO = 1.5
#: Signatures after which a task merges those that it has read.
PIECE_MARKS = 2_000_000
#: Bits of the filter that picks the texts of candidates.
FILTER_BITS = 1 << 21
#: Bits of a shingle's hash that choose the counter of its frequency: the counters' number is fixed.
COUNTER_BITS = 20
#: Rows and bytes of the sketches in one of the two blocks that a task compares, at most.
SKETCH_ROWS, SKETCH_BYTES = 4096, 1 << 20
#: 64-bit words of the smallest sketches. With fewer, chance would let more unlike sets pass.
SKETCH_WORDS = 16


class WordHashes(dict):
    """64-bit hashes of words, kept for the next text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that leaves no pattern."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles of a text, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8").lower().split()
    own = np.fromiter(map(WORDS.__getitem__, tokens), np.uint64, len(tokens))
    n = min(words, len(own))
    if not n:
        return own
    out = np.full(len(own) - n + 1, n, np.uint64)
    for i in range(n):
        out = mixed(out + own[i:len(own) - n + 1 + i])
    return np.unique(out)


@lru_cache(maxsize=4096)
def cut(number: int, least: Fraction) -> tuple[int, int, int]:
    """The end of a size class, into how many parts its sets are cut, and how many of these may be empty.

    Two sets of the class that are similar enough differ in fewer elements than there are parts to compare.
    """
    end = int(CLASS_RATIO ** (number + 1)) + 1
    differ = int(2 * (end - 1) * (1 - least) / (1 + least))
    spare = 1 + differ // 10 if differ else 0
    return end, differ + 1 + spare if differ else 0, spare


def signatures(own: np.ndarray, least: Fraction) -> np.ndarray:
    """Numbers of which any two similar but different sets share at least one.

    A set is cut into parts by hash range. Similar sets differ in so few
    elements that some part is the same in both; its content is a signature.
    If so many parts are empty that only those might agree, the set's smallest
    elements are signatures too: similar sets always share one of them.
    """
    n, number, out = len(own), 0, []
    if not n:
        return own
    while cut(number, least)[0] <= n:
        number += 1
    largest = int(n / least)
    for k in (number, number + 1):
        end, parts, spare = cut(k, least)
        if k > number and largest < cut(number, least)[0]:
            break
        if not parts:
            continue
        part = ((own >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        out.append(mixed(np.add.reduceat(mixed(own), starts) + part[starts] + np.uint64(k << 40)))
        if parts - len(starts) > spare:
            out.append(mixed(own[:n - int(np.ceil(float(least * n) - 1e-9)) + 1] ^ np.uint64(k)))
    return np.unique(np.concatenate(out)) if out else own[:0]


def arrays(values: list[np.ndarray]) -> pa.ListArray:
    """A column of arrays of 64-bit numbers."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def frequencies(sets: DataFrame) -> np.ndarray:
    """How many of ``sets`` (arrays ``own``) hold each shingle, in a fixed number of counters that shingles share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            hashes = batch.column("own").flatten().to_numpy().view(np.uint64)
            total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["counter", "n"])

    found = sets.select("own").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << COUNTER_BITS, np.int64)
    out[found["counter"].to_numpy()] = found["n"].to_numpy()
    return out


def rarest(own: np.ndarray, counts: np.ndarray, least: Fraction) -> np.ndarray:
    """The rarest elements of a set, so many that similar sets share one of them.

    Any order that all sets have in common will do, so shared counters make this less selective but never wrong.
    """
    order = np.lexsort((own, counts[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
    return own[order[:len(own) + 1 - -(-least.numerator * len(own) // least.denominator)]]


def size_classes(n: int, least: Fraction) -> range:
    """The size classes in which a set of ``n`` elements meets all sets that can be similar: its own, and perhaps the next."""
    number = 0
    while cut(number, least)[0] <= n:
        number += 1
    return range(number, number + 1 + (int(n / least) >= cut(number, least)[0]))


def sketch(own: np.ndarray, number: int, least: Fraction) -> bytes:
    """A bitmap of the set for its comparison in a size class: each element turns one bit over.

    So two sets differ in at least as many elements as their bitmaps do in bits.
    """
    bits = 64 * max(SKETCH_WORDS, -(-cut(number, least)[0] // 16))
    places = ((own >> np.uint64(32)) * np.uint64(bits)) >> np.uint64(32)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=bits) & 1).tobytes()


def sketched_links(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], least: Fraction) -> pd.DataFrame:
    """Links ``a, b`` that join the same sets as all pairs do whose sketches allow them to be similar."""
    order = np.argsort(sizes, kind="stable")
    ids, sizes = ids[order], sizes[order]
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(ids), -1)[order].T.copy()
    share, ratio = float((1 - least) / (1 + least)), float(1 / least)
    ends = np.searchsorted(sizes, sizes * ratio + 1e-6, "right")
    starts = np.searchsorted(sizes, sizes / ratio - 1e-6)
    root, free = np.arange(len(ids)), np.ones(len(ids), bool)
    for first in range(len(ids)):
        reached = [first] if free[first] else []
        free[first] = False
        while reached:
            at = reached.pop()
            start, end = max(first, starts[at]), ends[at]
            differ = np.bitwise_count(bits[:, start:end] ^ bits[:, at:at + 1]).sum(0, dtype=np.uint32)
            near = start + np.flatnonzero(free[start:end] & (differ <= share * (sizes[start:end] + sizes[at]) + 1e-6))
            free[near], root[near] = False, first
            reached += near.tolist()
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def sketched_clusters(sets: DataFrame, least: Fraction) -> DataFrame:
    """Cut clusters (``id, component, own``) into those whose members are linked by similar sketches.

    Returns ``id, component`` of the ids that have such a link. Sketches are much smaller than texts. They are compared
    within size classes, in pairs of blocks of a bounded size.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, cluster, own in zip(batch["id"].to_pylist(), batch["component"].to_pylist(), batch["own"]):
                own = own.values.to_numpy().view(np.uint64)
                rows += [(key, cluster, k, len(own), sketch(own, k, least)) for k in size_classes(len(own), least)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], ["id", "cluster", "class", "n", "sketch"])

    def compare(_: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return sketched_links(block["id"].to_numpy(), block["n"].to_numpy(), block["sketch"].tolist(), least)

    made = sets.select("id", "component", "own").mapInArrow(sketches, "id long, cluster long, class int, n long, sketch binary")
    made = stored(made, "sketches")
    rows = F.least(F.lit(SKETCH_ROWS), F.greatest(F.lit(1), F.lit(SKETCH_BYTES) / F.max(F.length("sketch"))))
    blocks = made.groupBy("cluster", "class").agg(F.ceil(F.count("*") / rows).alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("own"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    # Every two blocks meet in one task, where the members of each block meet too.
    dealt = made.join(blocks, ["cluster", "class"]).select(*made.columns, "blocks", own, F.explode(other).alias("other"))
    dealt = dealt.where("blocks = 1 or own <> other").select(
        *made.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    links = dealt.groupBy("cluster", "class", "low", "high").applyInPandas(compare, "a long, b long")
    return components(links, "sketched")


def merged_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the ids that share a mark within each piece of ``id, marks`` that a task reads.

    Returns ``mark, a, b``: each mark of a piece once, with an id ``a`` that stands for all that have it there, and
    links ``a``, ``b`` with a mark of no meaning. So no mark has more rows than there are pieces.
    """

    def piece(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table["id"].to_numpy()
        lists = table["marks"].chunk(0)
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        marks, first, which = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
        links, others = Unions(len(ids)), owner[first][which]
        differ = others != owner
        links.link(np.unique(np.stack([others[differ], owner[differ]], 1), axis=0).tolist())
        roots = np.array(links.roots(), np.int64)
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        a = pa.array(np.concatenate([ids[roots[owner[first]]], ids[moved]]))
        b = pa.concat_arrays([pa.nulls(len(marks), pa.int64()), pa.array(ids[roots[moved]])])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([marks, ids[moved]])), a, b], ["mark", "a", "b"])

    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += len(batch.column("marks").flatten())
        if n >= PIECE_MARKS:
            yield piece(held)
            held, n = [], 0
    if held:
        yield piece(held)


def mark_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` from the ids of each mark to its smallest one, in rows ``mark, a, b`` sorted so, and the links among the rows.

    Ids that share many marks mostly get the same link each time, which is then kept once.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        done = batch.filter(batch.column("b").is_valid())
        marks, a = (batch.filter(batch.column("b").is_null()).column(c).to_numpy() for c in ("mark", "a"))
        if last is not None:
            marks, a = np.r_[last[0], marks], np.r_[last[1], a]
        if not len(marks):
            yield done.select(["a", "b"])
            continue
        starts = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]])
        smallest = np.repeat(a[starts], np.diff(np.r_[starts, len(marks)]))
        last = marks[-1:], smallest[-1:]
        differ = np.flatnonzero(a != smallest)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([done.column("a"), pa.array(a[differ])]), pa.concat_arrays([done.column("b"), pa.array(smallest[differ])])],
            ["a", "b"],
        )


def bit_mask(place: Column) -> Column:
    """A 64-bit number with the one bit set that stands for ``place``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def only_candidates(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``id`` may be among ``ids``: all that are, and a few others.

    A bitmap of fixed size tells, so what the following join moves depends on
    the candidates and not on the size of their table.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = ids.select((place / 64).cast("int").alias("word"), bit_mask(place).alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    held = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words.collect():  # as many rows as the bitmap has words, at most
        held[word] = bits
    bitmap = F.split(F.lit(",".join(map(str, held.tolist()))), ",").cast("array<bigint>")
    return rows.where(F.get(bitmap, (place / 64).cast("int")).bitwiseAND(bit_mask(place)) != 0)


def linked_sets(sets: list[np.ndarray], least: Fraction) -> list[int]:
    """For each set the smallest position of a set that it is linked with, directly or not.

    The sets' shared elements, most frequent first, form a prefix tree: sorted
    sets walk it branch by branch. Each node on the way keeps its overlap with
    every set that can still be similar, so sets below it share that work. A
    set leaves the walk, and all of the branch below, once it lacks more of the
    path than its length allows.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), int)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    shared = count[code] > 1
    owner, element = owner[shared], rank[code[shared]]
    by_element = np.argsort(element, kind="stable")
    holders = owner[by_element]
    first = np.searchsorted(element[by_element], np.arange(element.max(initial=-1) + 2))
    by_owner = np.lexsort((element, owner))
    paths = np.split(element[by_owner], np.cumsum(np.bincount(owner, minlength=n))[:-1])
    order = sorted(range(n), key=lambda i: paths[i].astype(">u4").tobytes())
    slack = sizes * float(1 / least - 1) + 1e-6
    top, low = least.numerator, least.denominator + least.numerator

    def down(node, path, to):
        """The node at depth ``to`` of a path, from one above it: depth, sets alive, their overlaps."""
        depth, alive, overlap = node
        if to > depth:
            steps = path[depth:to]
            hits = np.concatenate([holders[first[e]:first[e + 1]] for e in steps])
            overlap = overlap + np.bincount(hits, minlength=n)[alive]
            on = to - overlap <= slack[alive]
            alive, overlap = alive[on], overlap[on]
        return to, alive, overlap

    links, stack = Unions(n), [(0, np.arange(n), np.zeros(n, int))]
    for at, i in enumerate(order):
        path = paths[i]
        following = paths[order[at + 1]] if at + 1 < n else path[:0]
        m = min(len(path), len(following))
        differ = np.flatnonzero(path[:m] != following[:m])
        branch = int(differ[0]) if len(differ) else m
        if branch > stack[-1][0]:
            stack.append(down(stack[-1], path, branch))
        _, alive, overlap = down(stack[-1], path, len(path))
        near = alive[(overlap * low >= top * (sizes[i] + sizes[alive])) & (alive != i)]
        links.link((i, int(j)) for j in near)
        while stack[-1][0] > branch:
            node = stack.pop()
            if stack[-1][0] < branch:
                stack.append(down(stack[-1], path, branch))
                break
    return links.roots()


def similar_groups(
    docs: DataFrame, words: int = 5, least: Fraction = Fraction(8, 10), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``least`` or more between their shingle sets.

    Returns ``doc_id, n_shingles, component_id`` for each input row;
    ``component_id`` is the smallest id reachable by links, its own included.
    Exact. Equal sets are linked at once and one of them stands for all.
    The others are gathered into clusters by shared signatures, large clusters
    once more by shared rare shingles and then by sketches of the sets, and
    prefix trees verify the links of each cluster. A cluster that is still large is cut into blocks
    that each hold a few common members; after that only members outside its
    largest group still meet all the rest. Null texts and texts without words
    link with nothing. Ids are unique; rows with a null id are left out.
    """

    @F.arrow_udf("struct<n:bigint,h1:bigint,h2:bigint,marks:array<bigint>>")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sets = [shingles(t.as_py(), words) for t in batch]
            marks = arrays([signatures(s, least) for s in sets])
            digest = [(int(s.sum()), int(mixed(s ^ np.uint64(7)).sum())) for s in sets]
            h1, h2 = (pa.array(np.array([d[i] for d in digest], np.uint64).view(np.int64)) for i in (0, 1))
            yield pa.StructArray.from_arrays(
                [pa.array([len(s) for s in sets], pa.int64()), h1, h2, marks], ["n", "h1", "h2", "marks"]
            )

    @F.arrow_udf("array<bigint>")
    def hashes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield arrays([shingles(t.as_py(), words) for t in batch])

    own = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(own.select("id", describe("text").alias("d")).select("id", "d.*"), "shingle-sets")
    kinds = stored(sets.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("first")), "kinds")

    def texts_of(ids: DataFrame) -> DataFrame:
        """``ids`` with their texts. The join is the same at every size; no other text is moved."""
        return only_candidates(own, ids).join(ids.hint("merge"), "id")

    def gathered(marked: DataFrame, name: str) -> DataFrame:
        """Clusters of ids joined by shared ``marks``."""
        marks = marked.select("id", "marks").mapInArrow(merged_marks, "mark long, a long, b long")
        edges = marks.repartition("mark").sortWithinPartitions("mark", "a").mapInArrow(mark_links, "a long, b long")
        return components(edges.distinct(), name)

    # Of equal sets only the first is verified.
    clusters = gathered(sets.where("n > 0"), "clusters").join(kinds.select(F.col("first").alias("id")), "id", "left_semi")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    clusters = stored(clusters.join(sizes, "component"), "clusters")
    crowded = clusters.where(F.col("size") > BLOCK_ROWS).select("id")
    if crowded.limit(1).count():
        # Passages that many documents share chain unlike ones together; rare shingles tell these apart.
        crowded = stored(crowded, "crowded-ids")
        crowded = stored(texts_of(crowded).select("id", hashes("text").alias("own")), "crowded")
        counts = docs.sparkSession.sparkContext.broadcast(frequencies(crowded))

        @F.arrow_udf("array<bigint>")
        def rare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                own = (x.values.to_numpy().view(np.uint64) for x in batch)
                yield arrays([rarest(x, counts.value, least) for x in own])

        finer = gathered(crowded.select("id", rare("own").alias("marks")), "finer")
        sizes = finer.groupBy("component").agg(F.count("*").alias("size"))
        finer = stored(finer.join(sizes, "component"), "finer-clusters")
        clusters = clusters.where(F.col("size") <= BLOCK_ROWS).unionByName(finer.where(F.col("size") <= BLOCK_ROWS)).select("id", "component")
        dense = finer.where(F.col("size") > BLOCK_ROWS).select("id", "component")
        if dense.limit(1).count():
            # Comparing these in pairs of blocks would copy each text once for every block; sketches leave few of them.
            clusters = clusters.unionByName(sketched_clusters(crowded.join(dense, "id"), least))
        clusters = stored(clusters, "clusters")

    def verify(_: tuple, block: pd.DataFrame) -> pd.DataFrame:
        """Pairs that join the same documents as all links of a block do."""
        block = block.drop_duplicates("id").sort_values("id")
        ids = block["id"].to_numpy()
        roots = np.array(linked_sets([shingles(t, words) for t in block["text"]], least))
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})

    def verified(dealt: DataFrame, name: str) -> DataFrame:
        """Links among the ids of each ``cluster`` and ``block``; several of these share a task."""
        tasks = max(1, dealt.count() // BLOCK_ROWS)
        task = F.pmod(F.xxhash64("cluster", "block"), F.lit(tasks)).alias("task")
        return stored(texts_of(dealt.select("id", task)).groupBy("task").applyInPandas(verify, "a long, b long"), name)

    numbered = clusters.join(
        stored(clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), "cluster-sizes"), "component"
    ).select("id", F.col("component").alias("cluster"), "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
    numbered = stored(numbered, "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    # In a large cluster, the members that a hash puts first go to every block.
    common = numbered.where("blocks > 1").where(F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks") * BLOCK_ROWS) < PIVOTS)
    links = verified(numbered.select("id", "cluster", "block").unionByName(common.select("id", "cluster", every)), "links")

    large = numbered.where("blocks > 1")
    if large.limit(1).count():
        found = components(links, "groups").withColumnRenamed("component", "own")
        large = stored(large.join(found, "id", "left").withColumn("own", F.coalesce("own", "id")), "large")
        sizes = large.groupBy("cluster", "own").count().groupBy("cluster").agg(F.max(F.struct("count", "own"))["own"].alias("main"))
        sizes = stored(sizes, "main")
        rest = stored(large.join(sizes, "cluster").where("own <> main").select("id", "cluster", "blocks"), "rest")
        parts = stored(rest.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")), "rest-sizes")
        pair = F.concat_ws("-", "part", "block").alias("block")
        asked = rest.join(parts, "cluster").select("id", "cluster", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), every)
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
        against = large.join(parts, "cluster").select("id", "cluster", part, "block")
        left = stored(asked.unionByName(against).select("id", "cluster", pair), "pairs")
        if left.limit(1).count():
            links = links.unionByName(verified(left, "more-links"))
    groups = components(links, "groups").withColumnRenamed("id", "first")
    named = stored(kinds.join(groups, "first", "left").select("n", "h1", "h2", F.coalesce("component", "first").alias("component_id")), "named")
    return sets.select("id", "n", "h1", "h2").join(named, ["n", "h1", "h2"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
