import random

import pytest
from pyspark.sql import functions as F

from procurelens.llm.importance import good_documents, gumbel_key, kth_largest, resample


@pytest.fixture
def texts(documents):
    rng = random.Random(5)

    def prose():
        return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 9))) for _ in range(90)).capitalize() + "."

    return documents([(i, prose() if i % 3 else prose().replace(" ", " | ").upper()) for i in range(300)])


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (2, None)], "doc_id long, quality int")


def test_held_out_good_documents_stay_and_bad_ones_go(texts, labels):
    kept = good_documents(texts, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == texts.columns
    assert {i for i in range(150, 300) if i % 3} <= ids
    assert not {i for i in range(150, 300) if i % 3 == 0} & ids


def test_a_sample_has_the_size_asked_for(texts, labels):
    weighed, least = resample(texts.where("doc_id < 300"), labels, size=40, seed=7)
    assert weighed.where(gumbel_key(7) >= least).count() == 40


def test_without_good_labels_or_rows(texts, labels, none):
    assert good_documents(texts, labels.limit(0)).count() == texts.count()
    assert good_documents(none, labels).collect() == []


def test_kth_largest_with_ties(spark):
    keys = spark.range(30_000).select((F.col("id") % 7).cast("double").alias("key"))
    values = sorted((r.key for r in keys.collect()), reverse=True)
    for k in (1, 4_285, 4_286, 20_000, 30_000):
        assert kth_largest(keys, k) == values[k - 1]
