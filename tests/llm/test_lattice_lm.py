import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelens.llm import lattice_lm
from procurelens.llm.lattice_lm import score_documents, word_log10

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_a_word_sums_over_all_cuts():
    pieces = {b" ": 0.1, b" a": 0.2, b"a": 0.05, b"b": 0.3, b"ab": 0.1, b" ab": 0.01}

    def cuts(word):
        return 1.0 if not word else sum(p * cuts(word[len(part) :]) for part, p in pieces.items() if word.startswith(part))

    logs = {part: math.log10(p) for part, p in pieces.items()}
    for word in (b"a", b"ab", b"abab", b"bbaab" * 20):
        assert word_log10(word, logs, 3) == pytest.approx(math.log10(cuts(b" " + word)))


@pytest.mark.parametrize("frequent", [0, 3, 200_000])
def test_base_scores_equal_a_plain_count(documents, monkeypatch, frequent):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", frequent)
    table = documents([(1, "The cat, the dog and THE bird"), (2, "the cat É é"), (3, "unseen words only \x00 🙂"), (4, "the cat")])
    table = table.withColumn("training", F.expr("doc_id is not null and doc_id <> 3"))
    tokens = [((r.text or "").encode().lower().split() + [None], r) for r in table.collect()]
    counts = Counter(token for words, r in tokens if r.training for token in words)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (str(r.doc_id), len(words), sum(counts[w] > 0 for w in words), total,
         round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words), 6)) for words, r in tokens)
    rows = score_documents(table, MODEL).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_without_rows_or_training_text(documents, none):
    assert score_documents(none.withColumn("training", F.lit(True)), MODEL).collect() == []
    rows = score_documents(documents([(1, "a b")]).withColumn("training", F.lit(False)), MODEL).collect()
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)} and all(math.isfinite(r.score) for r in rows)
