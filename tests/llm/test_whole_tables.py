"""Every job over whole small tables against a plain, quadratic or sequential computation of its result."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from bootlane.llm import jobs
from bootlane.llm.bpe import ranks_path, read_ranks

BLANKS = " \t\n\v\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def smallest_reachable(ids, links):
    """Each id's smallest reachable id, by repeated relaxation."""
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            if (best[a], best[b]) != (low, low):
                best[a] = best[b] = low
                changed = True
    return best


def test_near_embedding_groups(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    fits = {r.vec_id: (r.label, np.array(r.embedding, float)) for r in rows
            if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    links = [(a, b) for (a, (la, va)), (b, (lb, vb)) in combinations(fits.items(), 2)
             if la == lb and len(va) == len(vb) and va @ vb / np.sqrt((va @ va) * (vb @ vb)) >= 0.93]
    count, best = Counter(i for pair in links for i in pair), smallest_reachable([r.vec_id for r in rows], links)
    got = jobs.near_embedding_groups(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, count[i], best[i], i == best[i]) for i in best)


def test_nearest_embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 1024).astype(int) for r in rows if r.embedding and None not in r.embedding}
    want = set()
    for q, v in vectors.items():
        if q % 100 == 0:
            best = sorted((-int(v @ w), i) for i, w in vectors.items() if i != q)[:10]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in jobs.nearest_embeddings(spark, folder).collect()} == want


def test_source_mix(spark, folder, docs):
    rows = {r.doc_id: r for r in jobs.source_mix(spark, folder).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in docs}
    total = Counter()
    for i, _, s in docs:
        total[s] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, [5, 2, 1] * len(order)))
    target, open_, left = {}, set(order), 1.5 * sum(total.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * total[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * total[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    taken = Counter()
    for i, _, s in docs:
        r = rows[i]
        assert (r["size"], r.source_size) == (size[i], total[s])
        assert r.target == pytest.approx(target[s])
        assert 0 <= r.taken <= 2 * r["size"]
        assert all(0 <= p.position <= 1 for p in r.passes)
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    again = {r.doc_id: r for r in jobs.source_mix(spark, folder).collect()}
    assert again == rows


def test_document_shards(spark, folder, docs):
    rows = jobs.document_shards(spark, folder).collect()
    text = {i: t or "" for i, t, _ in docs}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in text.items()
    }
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = defaultdict(list)
    for r in rows:
        homes[text[r.doc_id]].append(r.shard)
    split = sum(len(set(s)) > 1 for s in homes.values())
    assert split <= 16  # a group is cut only where a shard is full


def test_document_tokens(spark, folder, docs):
    from bootlane.llm.bpe import PATTERN
    ranks = read_ranks(open(ranks_path(), "rb").read())
    pattern = PATTERN.replace(r"\x20", " ")
    known = tiktoken.Encoding("known", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for i, t, _ in docs:
        ids = known.encode_ordinary(t or "")
        want.add((i, len(ids), sha(",".join(map(str, ids))), sha(t or "")))
    assert {tuple(r) for r in jobs.document_tokens(spark, folder).collect()} == want


def test_repeated_lines(spark, folder, docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANKS).translate(lower)
    first = {}
    for i, t, _ in sorted(docs, key=lambda d: d[0]):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    want = set()
    for i, t, _ in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        want.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert {tuple(r) for r in jobs.repeated_lines(spark, folder).collect()} == want


def test_similar_document_groups(spark, folder, docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    links = []
    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and 10 * min(len(x), len(y)) >= 9 * max(len(x), len(y)) and 100 * len(x & y) >= 90 * len(x | y):
            links.append((a, b))
    best = smallest_reachable(sets, links)
    got = {tuple(r) for r in jobs.similar_document_groups(spark, folder).collect()}
    assert got == {(i, len(s), best[i]) for i, s in sets.items()}


def test_secrets_found(spark, folder, docs):
    patterns = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)),
        ("access", re.compile("AKIA[A-Z0-9]+")), ("hex", re.compile("[0-9a-f]+")),
    ]
    fits = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    want = set()
    for i, t, _ in docs:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns) for m in p.finditer(t or "") if fits[kind](m)]
        count = Counter(s[2] for s in spans)
        text = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        want.add((i, count["assign"], count["access"], count["hex"], sha(text)))
    assert {tuple(r)[:5] for r in jobs.secrets_found(spark, folder).collect()} == want


def test_document_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.document_quality(spark, folder).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert {r.doc_id for r in rows if r.held_out} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 5 == 0}
    marked = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [(r.predicted, marked[r.doc_id]) for r in rows if r.held_out and r.doc_id in marked]
    assert len(judged) > 50 and np.mean([a == b for a, b in judged]) >= 0.93


def test_personal_data_pseudonyms(spark, folder, docs):
    text = {i: t for i, t, _ in docs}
    rows = jobs.personal_data_pseudonyms(spark, folder).collect()
    mail = re.compile(r"[\w.]+@[\w.]+\w", re.A)
    for r in rows:
        old = text[r.doc_id]
        assert (r.text == old) == (r.n_replaced == 0)
        if old is not None:
            assert len(r.text) == len(old) or "." in old  # only the numbers of an address change their length
            assert not set(mail.findall(old)) & set(mail.findall(r.text))
