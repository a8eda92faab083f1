import random

import numpy as np

from procurelens.llm.ngram_join import BLOCK_SHINGLES, CountTree, similar_documents
from procurelens.llm import ngram_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Components by comparing every pair."""
    sets = [(i, shingles(text)) for i, text in rows]
    group = list(range(len(rows)))
    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: [i for (i, _), h in zip(rows, group) if h == g and i is not None] for g in group}
    return sorted(((i, len(s), i if not s else min(ids[g], default=None)) for (i, s), g in zip(sets, group)), key=str)


def edited(words, times, rng):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def sample(rng, copies):
    base = [f"w{rng.randrange(3000)}" for _ in range(200)]
    near = [(i, edited(base, rng.randrange(9), rng)) for i in range(copies)]
    other = [(100 + i, " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(1, 120)))) for i in range(40)]
    passage = " ".join(base[:60])
    return near + other + [(200 + i, f"{passage} {text}") for i, (_, text) in enumerate(other[:15])] + [(300, "A b"), (301, "a  B")]


def test_components_equal_those_of_all_pairs(documents):
    table = documents(sample(random.Random(1), 60))
    rows = [tuple(r) for r in table.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in similar_documents(table).collect()), key=str) == expected(rows)


def test_a_large_group_in_many_blocks_keeps_all_links(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(ngram_join, "SHARED_DOCUMENTS", 3)
    assert BLOCK_SHINGLES > 2_000
    table = documents(sample(random.Random(2), 90))
    rows = [tuple(r) for r in table.select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in similar_documents(table).collect()), key=str) == expected(rows)


def test_empty_table(none):
    assert similar_documents(none).collect() == []


def test_tree_finds_every_point_within_the_bound():
    rng = np.random.default_rng(3)
    counts = rng.poisson(2.0, (300, 64))
    sizes = counts.sum(axis=1)
    tree = CountTree(counts, sizes, 60)
    for i in range(0, 300, 20):
        shared = np.minimum(counts, counts[i]).sum(axis=1)
        assert sorted(tree.near(counts[i], sizes[i])) == np.flatnonzero(160 * shared >= 60 * (sizes + sizes[i])).tolist()


def test_pairs_at_half_similarity_are_found(documents):
    rows = []
    for i in range(30):
        common = " ".join(f"p{i}w{n}" for n in range(104))
        rows += [(2 * i, f"{common} {' '.join(f'a{i}w{n}' for n in range(49))}"), (2 * i + 1, f"{common} {' '.join(f'b{i}w{n}' for n in range(49))}")]
    found = similar_documents(documents(rows, odd=False), min_percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}
