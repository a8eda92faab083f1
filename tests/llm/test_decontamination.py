import itertools
import random

import pytest

from procurelens.llm import decontamination
from procurelens.llm.decontamination import contaminated_documents

ITEM = [f"item{n}" for n in range(30)]
FILLER = " ".join(f"filler{n}" for n in range(40))


@pytest.fixture
def benchmark(spark):
    rows = [(1, " ".join(ITEM)), (2, "only five words in here"), (3, None), (4, ""), (None, " ".join(f"other{n}" for n in range(12)))]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_exact_changed_and_partial_copies(documents, benchmark):
    changed = ["changed" if n % 7 == 5 else word for n, word in enumerate(ITEM)]
    table = documents([
        (1, f"{FILLER} {' '.join(ITEM).upper()}! {FILLER}"),
        (2, f"{FILLER} {', '.join(changed)}."),
        (3, f"{FILLER} {' '.join(ITEM[5:27])}"),
        (4, f"{FILLER} {' '.join(ITEM[:7])} {FILLER}"),
        (5, " ".join(reversed(ITEM))),
        (6, "only five words in here"),
        (7, " ".join(f"other{n}" for n in range(12))),
    ])
    found = {(r.doc_id, r.item_id): (r.first_word, r.equal_words, r.item_words) for r in contaminated_documents(table, benchmark).collect()}
    assert found == {(1, 1): (40, 30, 30), (2, 1): (40, 26, 30), (3, 1): (35, 22, 30), (7, None): (0, 12, 12), (6, 2): (0, 5, 5)}


def test_many_items_take_several_passes(documents, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_PER_PASS", 20)
    table = documents([(1, " ".join(ITEM)), (7, " ".join(f"other{n}" for n in range(12)))])
    assert {r.doc_id for r in contaminated_documents(table, benchmark).collect()} == {1, 7}


def test_empty_tables(documents, none, benchmark):
    assert contaminated_documents(none, benchmark).collect() == []
    assert contaminated_documents(documents([(1, "a b")]), benchmark.limit(0)).collect() == []


def test_only_hits_are_shuffled(documents, benchmark):
    plan = contaminated_documents(documents([(1, "a b")]), benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_copies_across_the_parts_of_a_long_item(spark, documents):
    item = [f"long{n}" for n in range(1010)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    table = documents([(1, f"{FILLER} {' '.join(item[990:1010])} {FILLER}"), (2, f"{FILLER} {' '.join(item[1000:])} {FILLER}")])
    assert [r.doc_id for r in contaminated_documents(table, benchmark).collect()] == [1]


def test_short_items_with_changed_words(spark, documents):
    items, copies = [], []
    for size, changes in ((8, 1), (9, 1), (10, 2), (11, 2)):
        item = [f"size{size}word{n}" for n in range(size)]
        items.append((size, " ".join(item)))
        for places in itertools.combinations(range(size), changes):
            copies.append((len(copies), f"before {' '.join('changed' if n in places else word for n, word in enumerate(item))} after"))
    found = contaminated_documents(documents(copies), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {i for i, _ in copies}


@pytest.mark.parametrize("changes", [0, 2, 4])
def test_every_stretch_of_twenty_words(spark, documents, changes):
    """Stretches from anywhere in a long item, between other words, compared with trying all places."""
    chance = random.Random(changes)
    item = [f"long{n}" for n in range(60)]
    copies = []
    for i in range(300):
        start = chance.randrange(41)
        words = item[start : start + 20]
        for place in chance.sample(range(20), changes):
            words[place] = "changed"
        copies.append((i, f"{FILLER} {' '.join(words)} {FILLER}"))
    copies += [(1000 + i, f"{FILLER} {' '.join(item[i : i + 15])} {FILLER}") for i in range(40)]
    found = contaminated_documents(documents(copies), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(300))


def test_items_of_a_few_words(spark, documents):
    items = [(n, " ".join(f"few{n}x{k}" for k in range(n))) for n in range(1, 8)]
    table = documents([(n, f"so, {text}!") for n, text in items] + [(10 + n, text.rpartition(" ")[0]) for n, text in items if n > 1])
    found = contaminated_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, n) for n in range(1, 8)}


def test_a_long_text_of_many_copies(spark, documents):
    items = [(n, " ".join(f"many{n}x{k}" for k in range(40))) for n in range(250)]
    whole = " ".join(text for _, text in items)
    begun = whole.split(" ", 5)[5]
    found = contaminated_documents(documents([(1, whole), (2, begun)]), spark.createDataFrame(items, "item_id long, text string"))
    places = {(r.doc_id, r.item_id): (r.first_word, r.equal_words) for r in found.collect()}
    assert places == {(doc, n): (40 * n - cut, 40 - cut * (n == 0)) for doc, cut in ((1, 0), (2, 5)) for n, _ in items}
