import random
import re
from collections import Counter

import pytest

from procurelens.llm.decision_list import judge_quality, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)


def prose(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randrange(1, 6) + str(rng.randrange(300)) for _ in range(n)) + "."


@pytest.fixture
def texts(documents):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(60, 200))) for i in range(120)]
    rows += [(200 + i, prose(rng, 80).replace(" ", "## ")) for i in range(60)]
    rows += [(300, "a b c a b c a b"), (301, "x\nx\n\nx y z 🙂\n x"), (302, "same word " * 400), (303, "a b")]
    return documents(rows)


def test_statistics_equal_a_plain_count(texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = sorted((tuple([r.doc_id, *(r[n] for n in names)]) for r in text_statistics(texts).collect()), key=str)
    assert got == sorted(((r.doc_id, *expected(r.text)) for r in texts.collect()), key=str)


def test_rules_separate_held_out_documents(spark, texts):
    labels = spark.createDataFrame(
        [(i, int(i < 200)) for i in [*range(0, 120, 2), *range(200, 260, 2)]] + [(1, None), (None, 0)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(texts, labels).collect()}
    assert all(kept[i] for i in range(1, 120, 2))
    assert not any(kept[i] for i in range(201, 260, 2))
    assert not kept[302] and not kept[303] and not kept[900]


def test_without_labels_only_the_base_rules_hold(spark, texts, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.kept for r in judge_quality(texts, labels).where("doc_id between 200 and 259").collect()} == {True}
    assert judge_quality(none, labels).collect() == []
