"""Near-duplicate embeddings by navigable small-world graphs, one graph for each shard of a label."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bootlane.llm.common import components, stored
from bootlane.llm.unions import Unions

#: Vectors in one graph, and queries that search a graph in one task.
GRAPH_ROWS, QUERY_ROWS = 16_384, 2_048
#: Links of a node in each layer, and width of the beam while a graph is built.
LINKS, BUILD_BEAM = 16, 48
#: First width of a search beam, queries of each task that are audited, and the share of their links to be found.
BEAM, AUDITED, RECALL = 48, 64, 0.995
#: Queries that walk a graph side by side, and single-precision error that a candidate may have.
ABREAST, SLACK = 512, 1e-4


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
    """Beam search of one layer, all queries in step: the ``beam`` nearest nodes found and their cosines.

    In every step each query visits the neighbours of its nearest node not yet
    expanded; it ends when all nodes in its beam are expanded.
    """
    n = len(queries)
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    fresh = np.zeros((n, beam), bool)
    visited = np.zeros((n, len(vectors)), bool)
    ids[:, 0], fresh[:, 0] = entry, True
    near[:, 0] = np.einsum("qd,qd->q", queries, vectors[entry])
    visited[np.arange(n), entry] = True
    on = np.arange(n)
    while len(on):
        best = np.where(fresh[on], near[on], -np.inf).argmax(1)
        open_ = fresh[on, best]
        on, best = on[open_], best[open_]
        if not len(on):
            break
        fresh[on, best] = False
        around = links[ids[on, best]]
        new = (around >= 0) & ~visited[on[:, None], around]
        visited[on[:, None], np.where(new, around, ids[on, best][:, None])] = True
        row, col = np.nonzero(new)
        cosines = np.full(around.shape, -np.inf, np.float32)
        cosines[row, col] = np.einsum("nd,nd->n", queries[on[row]], vectors[around[row, col]])
        hit = np.flatnonzero(cosines.max(1) > near[on].min(1))
        if len(hit):
            at = on[hit]
            all_near = np.concatenate([near[at], cosines[hit]], 1)
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[at] = np.take_along_axis(all_near, top, 1)
            ids[at] = np.take_along_axis(np.concatenate([ids[at], around[hit]], 1), top, 1)
            fresh[at] = np.take_along_axis(np.concatenate([fresh[at], new[hit]], 1), top, 1) & np.isfinite(near[at])
    return np.where(np.isfinite(near), ids, -1), near


def spread_out(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each row: nearest first, each nearer to the row than to those already chosen.

    What room is left goes to the nearest of the others.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[ids]
    between = np.einsum("qcd,qed->qce", own, own)
    chosen = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        shadowed = (chosen[:, :c] & (between[:, c, :c] > near[:, c, None])).any(1)
        chosen[:, c] = (ids[:, c] >= 0) & ~shadowed & (chosen[:, :c].sum(1) < most)
    rank = np.argsort(np.where(ids >= 0, ~chosen, 2), axis=1, kind="stable")[:, :most]
    picked = np.take_along_axis(ids, rank, 1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def build(vectors: np.ndarray, seed: int = 1) -> list[np.ndarray]:
    """Links of every layer of a graph over unit vectors, the lowest first; -1 fills up.

    Each node reaches up to a random layer. Nodes enter in waves, each at most
    as large as what is there, those of high layers first: a wave searches the
    graph for its neighbours, compares its own members, and is linked both ways.
    """
    n = len(vectors)
    levels = np.sort((-np.log(np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int))[::-1]
    layers = [np.full((n, LINKS * (2 if level == 0 else 1)), -1) for level in range(levels[0] + 1)]
    done = 1
    while done < n:
        wave = np.arange(done, min(n, 2 * done, done + ABREAST))
        entry = np.zeros(len(wave), int)
        for level in range(len(layers) - 1, -1, -1):
            links, inside = layers[level], levels[wave] >= level
            ids, near = walk(vectors[:done], links[:done], vectors[wave], entry, BUILD_BEAM if inside.any() else 1)
            entry = ids[np.arange(len(wave)), near.argmax(1)]
            own = wave[inside]
            if not len(own):
                continue
            peers = vectors[own] @ vectors[own].T
            np.fill_diagonal(peers, -np.inf)
            top = np.argsort(-peers, axis=1)[:, :LINKS]
            cosines = np.take_along_axis(peers, top, 1)
            ids = np.concatenate([ids[inside], np.where(np.isfinite(cosines), own[top], -1)], 1)
            links[own, :LINKS] = spread_out(vectors, ids, np.concatenate([near[inside], cosines], 1), LINKS)
            back_link(vectors, links, own)
        done = wave[-1] + 1
    return layers


def back_link(vectors: np.ndarray, links: np.ndarray, own: np.ndarray) -> None:
    """Link the neighbours of ``own`` back to them; a node with too many links keeps those most spread out."""
    to, source = links[own].ravel(), np.repeat(own, links.shape[1])
    to, source = to[to >= 0], source[to >= 0]
    order = np.argsort(to, kind="stable")
    to, source = to[order], source[order]
    nodes, first, count = np.unique(to, return_index=True, return_counts=True)
    place = np.arange(len(to)) - np.repeat(first, count)
    step = links.shape[1]
    for at in range(0, count.max(initial=0), step):
        part = (place >= at) & (place < at + step)
        row = np.searchsorted(nodes, to[part])
        added = np.full((len(nodes), step), -1)
        added[row, place[part] - at] = source[part]
        used = np.unique(row)
        now, more = links[nodes[used]], added[used]
        more[(more[:, :, None] == now[:, None, :]).any(2)] = -1
        both = np.concatenate([now, more], 1)
        near = np.einsum("nd,ncd->nc", vectors[nodes[used]], vectors[both])
        links[nodes[used]] = spread_out(vectors, both, np.where(both >= 0, near, -np.inf), step)


def close_ones(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float):
    """All (query, node) pairs with a cosine of about ``least`` or more.

    Beams widen for queries whose beam holds little else than such nodes, and
    for all while an audit of some queries against every vector finds too few.
    """
    entry = np.zeros(len(queries), int)
    for links in layers[:0:-1]:
        ids, near = walk(vectors, links, queries, entry, 1)
        entry = ids[:, 0]
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    there = (queries[audited] @ vectors.T >= least).sum()
    found: list = [None] * len(queries)
    todo, beam = np.arange(len(queries)), BEAM
    while len(todo):
        if beam * 2 * LINKS >= len(vectors) and beam > BEAM:  # the beam would visit most vectors anyway
            for q in todo:
                found[q] = np.flatnonzero(vectors @ queries[q] >= least)
            break
        ids, near = walk(vectors, layers[0], queries[todo], entry[todo], beam)
        for q, own, cosines in zip(todo, ids, near):
            found[q] = own[cosines >= least]
        todo, beam = todo[(near >= least).sum(1) > beam // 2], beam * 2
        if not len(todo) and sum(len(found[q]) for q in audited) < RECALL * there:
            todo = np.arange(len(queries))
    return np.repeat(np.arange(len(queries)), [len(f) for f in found]), np.concatenate(found).astype(int)


def units(column: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, float) for v in column])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def graph_of(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard's graph, each with its links in every layer."""
    shard = shard.sort_values("id", ignore_index=True)
    layers = build(units(shard["v"]).astype(np.float32))
    shard["node"] = shard.index
    shard["links"] = [np.concatenate(own).astype(np.int32) for own in zip(*layers)]
    return shard


def search_graph(key: tuple, graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Links of each query to a graph's vectors (by copies), and pairs that join the same sets as all links."""
    if not len(graph) or not len(asked):
        return pd.DataFrame({"id": [], "links": [], "other": []}, dtype="int64")
    graph = graph.sort_values("node")
    exact, flat, ids = units(graph["v"]), np.stack(graph["links"]), graph["id"].to_numpy()
    layers = np.split(flat, range(2 * LINKS, flat.shape[1], LINKS), axis=1)
    own = units(asked["v"])
    least, vectors = float(asked["least"].iloc[0]), exact.astype(np.float32)
    pairs = []
    for at in range(0, len(own), ABREAST):
        q, node = close_ones(vectors, layers, own[at:at + ABREAST].astype(np.float32), least - SLACK)
        pairs.append((q + at, node))
    q, node = (np.concatenate(x) for x in zip(*pairs))
    asked_ids = asked["id"].to_numpy()
    true = (np.einsum("nd,nd->n", own[q], exact[node]) >= least) & (asked_ids[q] != ids[node])
    q, node = q[true], node[true]
    links = np.bincount(q, graph["copies"].to_numpy()[node], len(own)).astype(np.int64)
    names, number = np.unique(np.concatenate([asked_ids, ids]), return_inverse=True)
    sets = Unions(len(names))
    sets.link(zip(number[q].tolist(), number[len(own) + node].tolist()))
    roots = np.array(sets.roots())
    moved = np.flatnonzero(roots != np.arange(len(names)))
    return pd.concat([
        pd.DataFrame({"id": asked_ids, "links": links, "other": asked_ids}),
        pd.DataFrame({"id": names[moved], "links": 0, "other": names[roots[moved]]}),
    ])


def near_embeddings(
    rows: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal labels whose cosine is ``least`` or more, and group what is linked.

    Returns for each row ``vec_id, n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether
    that is the row's own). Equal vectors are linked without a search: one of
    them stands for all. The others of a label are dealt into shards of bounded
    size with a graph each; every vector queries all graphs of its label, and
    each link found is verified in double precision. Vectors that are null,
    empty, zero or hold null or non-finite components, null labels and null ids
    link with nothing; nor do vectors of different lengths.
    """
    v = F.transform(vector_col, lambda x: x.cast("double") + 0.0)
    fits = F.expr(
        f"{id_col} is not null and {label_col} is not null and size({vector_col}) > 0"
        f" and forall({vector_col}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        f" and exists({vector_col}, x -> x <> 0)"
    )
    own = rows.select(
        F.col(id_col).alias("id"), F.when(fits, F.xxhash64(F.col(label_col).cast("string"), F.size(vector_col))).alias("part"),
        F.when(fits, v).alias("v"),
    ).withColumns({"h1": F.xxhash64("part", "v"), "h2": F.xxhash64(F.lit(1), "part", "v")})
    usable = own.where("v is not null")
    kinds = stored(
        usable.groupBy("part", "h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("v").alias("v")), "vectors"
    )
    shards = stored(
        kinds.groupBy("part").agg(F.ceil(F.count("*") / GRAPH_ROWS).alias("graphs"), F.ceil(F.count("*") / QUERY_ROWS).alias("blocks")), "parts"
    )
    dealt = kinds.join(shards, "part").withColumns({
        "graph": F.pmod("h1", F.col("graphs")), "block": F.pmod("h2", F.col("blocks")),
    }).select("part", "graph", "block", "graphs", "blocks", F.col("first").alias("id"), "copies", "v")
    graphs = stored(
        dealt.select("part", "graph", "blocks", "id", "copies", "v").groupBy("part", "graph").applyInPandas(
            graph_of, "part long, graph long, blocks long, id long, copies long, v array<double>, node int, links array<int>"
        ),
        "graphs",
    )
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = dealt.select("part", every("graphs").alias("graph"), "block", "id", "v", F.lit(least).alias("least"))
    searched = stored(
        graphs.withColumn("block", every("blocks")).groupBy("part", "graph", "block")
        .cogroup(asked.groupBy("part", "graph", "block")).applyInPandas(search_graph, "id long, links long, other long"),
        "links",
    )
    groups = components(searched.select(F.col("id").alias("a"), F.col("other").alias("b")), "vector-groups")
    found = (
        kinds.select("part", "h1", "h2", "copies", "first")
        .join(searched.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("part", "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first").alias("component_id"))
    )
    found = stored(found, "found")
    component = F.coalesce("component_id", "id")
    return own.select("id", "part", "h1", "h2").join(found, ["part", "h1", "h2"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
