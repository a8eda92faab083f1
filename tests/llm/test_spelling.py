"""Spelling variants, compared with an edit distance of all pairs. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelens.llm import spelling
from procurelens.llm.spelling import count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(counts):
    result = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        best = near[0] if near and -near[0][0] >= 10 * n else None
        result[word] = [best and best[1], None, n, len(near), best and -best[0]]
    for word, row in result.items():
        root = word
        while result[root][0]:
            root = result[root][0]
        row[1] = root
    return {word: tuple(row) for word, row in result.items()}


@pytest.mark.parametrize("block", [2_000, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    chance = random.Random(3)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "abababa", "bababab", "éaaaaaa", "aaaaaaé"}
    for _ in range(25):
        word = "".join(chance.choice("abcé") for _ in range(chance.randrange(7, 13)))
        for _ in range(8):
            at = chance.randrange(len(word) + 1)
            word = word[:at] + chance.choice(["", "a", "ÿ"]) + word[at + chance.randrange(2):]
            if len(word) >= 7:
                words.add(word)
    counts = {word: chance.choice([2, 2, 3, 20, 25, 250, 2500, 30000]) for word in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling_variants(table).collect()
    assert len(rows) == len(counts)
    assert {row[0]: tuple(row)[1:] for row in rows} == by_all_pairs(counts)


@pytest.mark.parametrize("at_once", [500_000, 2])
def test_words_are_counted_in_whole_texts(documents, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", at_once)
    texts = [(1, "Sentence, SENTENCE x9sentence ÉCOLES écoles ×÷×÷×÷× 漢字sentence🙂"), (2, "filling " * 70_000 + "sentence"), (3, "ÀÀÀÀÀÀÀ ààààààà")]
    table = documents(texts)
    want = Counter(
        word for row in table.collect() for word in re.findall("[a-zÀ-ÿ]+", (row.text or "").encode().lower().decode()))
    assert dict(map(tuple, count_words(table).collect())) == {w: n for w, n in want.items() if len(w) >= 7 and n > 1}


def test_without_words(none, spark):
    assert spelling_variants(count_words(none)).collect() == []
    single = spark.createDataFrame([("alonely", 5)], "word string, n long").withColumn("form", F.lit("x"))
    assert [tuple(row) for row in spelling_variants(single).collect()] == [("alonely", None, "alonely", 5, 0, None)]
