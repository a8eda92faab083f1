import random

import numpy as np

from procurelens.llm.toxicity import calibrate, held_out, score_toxicity, train


def test_held_out_accuracy(spark, documents):
    rng = random.Random(6)
    # Invented words stand for insults.
    insults = ["grobble", "snarfing", "wubbly"]

    def text(toxic):
        words = [f"w{rng.randrange(500)}" for _ in range(60)]
        return " ".join([*words, *rng.sample(insults, 2)] if toxic else words)

    table = documents([(i, text(i % 8 == 0)) for i in range(1_200)])
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 800, 2)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = score_toxicity(table, train(table.where("doc_id < 800"), labels)).collect()
    assert len(rows) == table.count() and all(0 <= r.score <= 1 for r in rows)
    late = [(r.doc_id % 8 == 0, r.predicted == 1) for r in rows if r.doc_id is not None and r.doc_id < 1_200 and r.doc_id >= 920]
    assert np.mean([toxic == predicted for toxic, predicted in late]) > 0.97


def test_without_examples_every_score_is_the_prior(spark, documents, none):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    table = documents([(1, "a b c")])
    assert {r.score for r in score_toxicity(table, train(table, labels)).collect()} == {0.0}
    assert score_toxicity(none, train(none, labels.limit(0))).collect() == []


def test_the_curve_never_falls():
    rng = np.random.default_rng(7)
    margins, chances = calibrate(rng.normal(2, 1, 200), np.append(rng.normal(0, 1, 900), rng.normal(2, 1, 100)), 0.1)
    assert (np.diff(margins) >= 0).all() and (np.diff(chances) >= 0).all()
    assert chances[0] < 0.05 and chances[-1] > 0.6


def test_held_out_part_is_about_its_share(spark):
    assert 230 < spark.range(1_000).toDF("doc_id").where(held_out(4, 2)).count() < 270
