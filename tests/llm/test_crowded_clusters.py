"""Documents that share passages: unlike ones stay apart, similar ones are found, in clusters of many blocks too."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from bootlane.llm import overlap


def shingled(text, words):
    tokens = text.lower().split()
    n = min(words, len(tokens))
    return {tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1)} if n else set()


@pytest.mark.parametrize("words, least", [(5, Fraction(8, 10)), (3, Fraction(9, 10))])
def test_shared_passages(spark, monkeypatch, words, least):
    monkeypatch.setattr(overlap, "BLOCK_ROWS", 6)
    monkeypatch.setattr(overlap, "PIVOTS", 2)
    rng = random.Random(5)
    invented = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passages = [invented(40) for _ in range(3)]
    texts = []
    for _ in range(40):  # made-up texts: own words around a shared passage, some with copies that differ in a few words
        text = invented(rng.randrange(5, 40)) + rng.choice(passages) + invented(rng.randrange(5, 20))
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 3])):
            text = list(text)
            text[rng.randrange(len(text))] = "changed"
            texts.append(text)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " ".join(texts[0])), (903, " ".join(texts[0]))]
    sets = {i: shingled(t or "", words) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = overlap.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, least).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_unlike_texts_around_one_passage_are_told_apart_without_their_texts(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_ROWS", 6)
    monkeypatch.setattr(overlap, "SKETCH_ROWS", 40)
    compared, stored = {}, overlap.stored

    def counted(df, name):
        result = stored(df, name)
        compared[name] = result.count()
        return result

    monkeypatch.setattr(overlap, "stored", counted)
    passage = " ".join(f"shared{i}" for i in range(60))
    # Made-up texts: twelve words of their own before the passage; each fifth one has a copy with another last word.
    texts = [" ".join(f"own{i}x{j}" for j in range(12)) + f" {passage}" for i in range(120)]
    rows = [*enumerate(texts), *((1000 + i, f"{texts[i]} changed") for i in range(0, 120, 5))]
    found = overlap.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i, _ in rows}
    assert compared["blocks"] + compared.get("pairs", 0) < len(rows)
