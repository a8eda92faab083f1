"""Language models, compared with a plain recursion, and results on held-out texts. All texts are made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from procurelens.llm import language_id
from procurelens.llm.language_id import ORDER, Models, _hashes, fit, identify_languages, letters_of, train


def runs_of(texts):
    return Counter(
        tuple(codes[i : i + ORDER]) for text in texts
        for codes in [[0] * (ORDER - 2) + letters_of(text).tolist()] for i in range(len(codes) - ORDER + 1))


def plain_chance(runs, letters):
    """Interpolated Kneser-Ney by its definition, with dictionaries."""
    if not letters:
        return 1 / 0x110000
    once, twice = (sum(n == k for n in runs.values()) for k in (1, 2))
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    shorter = Counter(run[1:] for run in runs)
    after = {run: n for run, n in runs.items() if run[:-1] == letters[:-1]}
    lower = plain_chance(shorter, letters[1:])
    if not after:
        return lower
    total = sum(after.values())
    return max(0, after.get(letters, 0) - discount) / total + discount * len(after) / total * lower


def test_chances_equal_the_definition():
    texts = {"aa": ["abba baba, abc", "bab cab"], "bb": ["zebra abba zz", "ézé"]}
    counted = {language: runs_of(some) for language, some in texts.items()}
    models = fit([(language, np.array(run, "<u4").tobytes(), n) for language, runs in counted.items() for run, n in runs.items()])
    chance = random.Random(1)
    tried = [run for runs in counted.values() for run in runs] + [tuple(chance.choice([0, 97, 98, 122, 233, 99999]) for _ in range(ORDER)) for _ in range(300)]
    codes = np.array(tried, dtype=np.uint32)
    found = models.chance(_hashes(list(codes.T)), _hashes(list(codes.T[:-1])))
    want = [[plain_chance(counted[language], run) for language in models.languages] for run in tried]
    assert np.allclose(found, want, rtol=1e-9)


def test_long_texts_are_read_whole(monkeypatch):
    models = fit([("x", np.array(run, "<u4").tobytes(), n) for run, n in runs_of(["some words of it"]).items()])
    text = "words of some, it! " * 50
    whole = models.bits(text)
    monkeypatch.setattr(language_id, "CHUNK_LETTERS", 7)
    assert models.bits(text)[1] == whole[1] and np.allclose(models.bits(text)[0], whole[0])


SYLLABLES = defaultdict(lambda: "ba be bi bo", {"one": "ka ke li mo", "two": "ke li mo tu", "three": "éa ße li ka"})


@pytest.fixture(scope="module")
def labelled(spark):
    chance = random.Random(7)
    rows = []
    for i in range(600):
        language = chance.choice(["one", "two", "three"])
        words = ["".join(chance.choices(SYLLABLES[language].split(), k=3)) for _ in range(12)]
        rows.append((i, " ".join(words), language, "x"))
    rows += [(1000, None, "one", "x"), (None, "kake limo", None, "x"), (1001, " 12 !", "one", "x"), (1002, "", None, "x"), (5, "keli", "two", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_held_out_texts_are_recognised(labelled):
    models = train(labelled.where("doc_id < 400"))
    assert models.languages == ["one", "three", "two"]
    found = {(row.doc_id, row.lang_pred): row for row in identify_languages(labelled, models).collect()}
    truth = {row.doc_id: row.lang for row in labelled.where("doc_id between 400 and 599").collect()}
    right = [(i, language) in found for i, language in truth.items()]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= row.score <= 1 for row in found.values())
    for i in (1000, 1001, 1002):
        assert (found[i, "und"].score, found[i, "und"].trusted) == (0, False)
    assert sum(i is None for i, _ in found) == 1


def test_an_unknown_script_is_not_trusted(spark, labelled):
    models = train(labelled.where("doc_id < 400"))
    (row,) = identify_languages(spark.createDataFrame([(1, "漢字仮名")], "doc_id long, text string"), models).collect()
    assert row.lang_pred in models.languages and not row.trusted


def test_without_rows_or_languages(labelled):
    nothing = train(labelled.limit(0))
    assert isinstance(nothing, Models) and nothing.languages == []
    assert {row.lang_pred for row in identify_languages(labelled, nothing).collect()} == {"und"}
    assert identify_languages(labelled.limit(0), nothing).collect() == []
