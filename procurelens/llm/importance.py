"""Quality classifier by importance resampling.

Two generative models give the probability of a text from its hashed n-grams:
one learned from good documents, one from all. The logarithm of their ratio
weighs each document. Documents are then sampled without replacement in
proportion to their weights: Gumbel noise is added to each logarithm and the
largest sums are taken.

The n-grams run over word forms: the order of small letters, capitals, digits
and other characters in a word, and whether it repeats the word before it. The
words themselves would mostly tell languages and topics apart, of which the
sample should keep the corpus's mixture.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from procurelens.llm.hashed_counts import feature_totals
from procurelens.llm.words import shingle_hashes, text_bytes, word_hashes
from procurelens.session import stored
from procurelens.sources.tables import Tables

BUCKETS = 10_000
# Good documents that the target model is learned from, at most; chosen by a hash of their ids.
TARGET_DOCUMENTS = 20_000
SMOOTHING = 1.0
# Keys that the driver sorts to find the last one of a sample.
SORTED_KEYS = 10_000


_FORM = np.arange(256, dtype=np.uint8)
_FORM[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_FORM[ord("A") : ord("Z") + 1] = ord("c")
_FORM[ord("0") : ord("9") + 1] = ord("0")


def _features(text: np.ndarray) -> np.ndarray:
    """Buckets of all runs of one to three word forms."""
    words = word_hashes(text)
    kinds = _FORM[text]
    forms = word_hashes(kinds[np.diff(kinds, prepend=np.uint8(0)) != 0])
    forms[1:] += words[1:] == words[:-1]
    grams = [shingle_hashes(forms, n) for n in (1, 2, 3) if n <= len(forms)]
    return (np.concatenate([forms[:0], *grams]) % np.uint64(BUCKETS)).astype(np.int64)


def target_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's probability in good documents (``quality`` 1) to that in all."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    chosen = {row[0] for row in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS).collect()}
    totals = feature_totals(documents, [chosen], _features, BUCKETS) + SMOOTHING
    every, target = np.log(totals / totals.sum(axis=1, keepdims=True))
    return target - every if chosen else np.zeros(BUCKETS)


def with_importance(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``(document, importance)``: each row as a struct and the log ratio of its whole text; 0 for an empty or null one."""
    whole = documents.select(F.struct("*").alias("document"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["document"].field("text").fill_null("")
            weights = [float(ratios[_features(text)].sum()) for text in text_bytes(texts)]
            yield pa.RecordBatch.from_arrays([batch["document"], pa.array(weights, pa.float64())], ["document", "importance"])

    return whole.mapInArrow(weigh, StructType(list(whole.schema.fields)).add("importance", DoubleType()))


def gumbel_key(seed: int) -> Column:
    """``importance`` plus Gumbel noise that depends on the document's id and the seed only."""
    uniform = (F.shiftrightunsigned(F.xxhash64("document.doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(2.0**52)
    return F.col("importance") - F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of a column without nulls, found by counting ever smaller ranges."""
    name = keys.columns[0]
    value = F.col(name)
    low, high = keys.agg(F.min(value), F.max(value)).first()
    while True:
        inside = keys.where(value.between(low, high))
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            return low
        part = F.least(F.floor((value - low) / width), F.lit(999))
        counts = inside.groupBy(part.alias("part")).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, count, least, most in sorted(counts, reverse=True):
            if k <= count:
                break
            k -= count
        if count <= SORTED_KEYS:
            return sorted((row[0] for row in keys.where(value.between(least, most)).collect()), reverse=True)[k - 1]
        low, high = least, most


def resample(documents: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 0) -> tuple[DataFrame, float]:
    """``with_importance(documents)`` and the least key of the sample: rows whose ``gumbel_key(seed)`` reaches it are the sample.

    ``size`` is the number of rows to sample; by default as many as are likelier
    under the target model than under that of all documents, or equally likely.
    Rows tied with the last one are all sampled. Null and empty texts have importance 0. Repeated
    rows share their fate. Without good labels every document is equally likely,
    and by default all stay.
    """
    weighed = with_importance(documents, target_ratios(documents, labels))
    keys = stored(weighed.select("importance", gumbel_key(seed).alias("key")), "importance-keys")
    if size is None:
        size = keys.where("importance >= 0").count()
    return weighed, kth_largest(keys.select("key"), size) if size else float("inf")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The sampled rows of ``documents``, with their columns."""
    weighed, least = resample(documents, labels)
    return weighed.where(gumbel_key(0) >= least).select("document.*")


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for a corpus like the good ones, and whether the sample keeps it."""
    tables = Tables(spark, root)
    weighed, least = resample(tables.documents.select("doc_id", "text"), tables.labels)
    return weighed.select("document.doc_id", "importance", (gumbel_key(0) >= least).alias("kept"))
