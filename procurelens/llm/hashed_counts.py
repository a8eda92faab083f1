"""Totals of hashed text features over a whole table, for all documents and for given ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.words import text_bytes


def feature_totals(
    documents: DataFrame, groups: list[set[int]], features: Callable[[np.ndarray], np.ndarray], buckets: int
) -> np.ndarray:
    """Row 0: how often each bucket occurs among the features of all ``documents(doc_id, text)``.

    Row k: the same over the documents whose ids are in ``groups[k - 1]``, sets
    of bounded size. ``features`` turns the bytes of a text into bucket numbers.
    A task adds up what it reads, so only one total per task and bucket is
    shuffled, and ``buckets`` of them reach the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 + len(groups), buckets), dtype=np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])):
                found, times = np.unique(features(text), return_counts=True)
                totals[0, found] += times
                for row, ids in enumerate(groups, 1):
                    if doc_id in ids:
                        totals[row, found] += times
        used = np.flatnonzero(totals[0])
        lists = pa.FixedSizeListArray.from_arrays(pa.array(totals[:, used].T.ravel()), len(totals)).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), lists], ["bucket", "totals"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sums = [F.sum(F.get("totals", F.lit(row))) for row in range(1 + len(groups))]
    rows = texts.mapInArrow(add_up, "bucket long, totals array<long>").groupBy("bucket").agg(*sums).collect()
    result = np.zeros((1 + len(groups), buckets))
    for bucket, *totals in rows:
        result[:, bucket] = totals
    return result
