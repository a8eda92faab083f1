"""Removal of passages that repeat text found earlier in the corpus.

A word goes if it lies in a run of ``min_words`` words that occurs earlier, by
document id and place. Sentences that occur earlier go too where they follow
each other, or such a run, for at least ``min_words`` words, so short phrases
that many documents share remain.

Comparing the runs at all places would take a row for each word. Instead,
neighbouring runs form one stretch while the least hash of the short word groups
in them stays the same. Equal runs always have the same least hash. So inside a
copied passage whole stretches are equal, and only stretches that share this
hash but differ, as at a passage's edges, are compared run by run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.llm.words import mix, word_hashes
from procurelens.session import stored
from procurelens.sources.tables import Tables

MIN_WORDS = 40
# What parts two sentences: a line's end, or spaces after a full stop, question or exclamation mark.
UNIT_END = re.compile(r"\n|(?<=[.!?])[ \t]+|\Z")
SPANS = "array<struct<start:int,end:int>>"
PIECE = "doc_id long, text_key long, begin int, until int, start int, end int, digest long, least long"
# Rows in a batch that goes back to Spark, unless one text has more.
BATCH_ROWS = 50_000
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_IS_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class _Words:
    """Places and hashes of a text's words; case and spacing do not count."""

    def __init__(self, text: str):
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = ~_IS_SPACE[np.minimum(characters, len(_IS_SPACE) - 1)]
        inside[1:] &= ~inside[:-1]
        self.starts = np.flatnonzero(inside)
        self.count = len(self.starts)
        # Where each word begins, with the spaces before the first one, and the text's end.
        self.edges = np.append(self.starts, len(text))
        self.edges[0] = 0
        hashes = word_hashes(np.frombuffer(" ".join(text.lower().split()).encode("utf-8", "surrogatepass"), np.uint8))
        steps = np.full((2, self.count + 1), [[_BASE], [_BASE_INVERSE]], np.uint64)
        steps[:, 0] = 1
        power, self.inverse = np.multiply.accumulate(steps, axis=1)
        self.sums = np.zeros(self.count + 1, np.uint64)
        np.cumsum(hashes * power[:-1], out=self.sums[1:])

    def ranges(self, begin: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Words, characters and digest of each range, one row for each of the five."""
        return np.stack([begin, until, self.edges[begin], self.edges[until], self.digests(begin, until)])

    def digests(self, begin: np.ndarray, until: np.ndarray) -> np.ndarray:
        """One hash for the words of each range."""
        return mix((self.sums[until] - self.sums[begin]) * self.inverse[begin] + (until - begin).astype(np.uint64)).view(np.int64)

    def sentences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the sentences with words."""
        ends = np.unique(np.searchsorted(self.starts, [0, *(found.end() for found in UNIT_END.finditer(text))]))
        return ends[:-1], ends[1:]

    def stretches(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of neighbouring runs of ``size`` words with the same least hash, and that hash."""
        if self.count < size:
            return (np.zeros(0, np.int64),) * 3
        group = max(1, size // 2)
        first = np.arange(self.count - group + 1)
        least, width, wanted = self.digests(first, first + group), 1, size - group + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        turns = np.flatnonzero(least[1:] != least[:-1]) + 1
        begin = np.append(0, turns)
        return begin, np.append(turns, len(least)) + size - 1, least[begin]


def _rows(batch: pa.RecordBatch, found: Iterator[tuple[int, np.ndarray, np.ndarray | None]]) -> Iterator[pa.RecordBatch]:
    """Batches of ranges, from the batch's row, the columns of ``_Words.ranges`` and the least hashes, if any."""
    def joined(parts: list) -> pa.RecordBatch:
        taken = pa.array(np.repeat([source for source, _, _ in parts], [ranges.shape[1] for _, ranges, _ in parts]), pa.int64())
        least = [pa.nulls(ranges.shape[1], pa.int64()) if hashes is None else pa.array(hashes, pa.int64()) for _, ranges, hashes in parts]
        *places, digest = np.concatenate([ranges for _, ranges, _ in parts], axis=1)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(taken), batch["text_key"].take(taken), *[pa.array(x, pa.int32()) for x in places],
             pa.array(digest, pa.int64()), pa.concat_arrays(least)],
            ["doc_id", "text_key", "begin", "until", "start", "end", "digest", "least"])

    parts, size = [], 0
    for part in found:
        parts.append(part)
        size += part[1].shape[1]
        if size >= BATCH_ROWS:
            yield joined(parts)
            parts, size = [], 0
    if parts:
        yield joined(parts)


def _cutter(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sentences and stretches of all texts."""
    def found(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        for source, text in enumerate(batch["text"]):
            text = text.as_py()
            words = _Words(text)
            yield source, words.ranges(*words.sentences(text)), None
            begin, until, least = words.stretches(min_words)
            yield source, words.ranges(begin, until), least

    return lambda batches: (rows for batch in batches for rows in _rows(batch, found(batch)))


def _run_cutter(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All runs of ``min_words`` words in the given stretches."""
    def found(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, None]]:
        for source, (text, stretches) in enumerate(zip(batch["text"], batch["stretches"])):
            begin = np.concatenate([np.arange(s["begin"], s["until"] - min_words + 1) for s in stretches.as_py()])
            yield source, _Words(text.as_py()).ranges(begin, begin + min_words), None

    return lambda batches: (rows for batch in batches for rows in _rows(batch, found(batch)))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored, without keeping the shuffle files of its making, which are larger than the result."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return stored(df, purpose)
    finally:
        conf.set(CLEANUP, before)


def _later(pieces: DataFrame) -> DataFrame:
    """``pieces`` whose words occur earlier, with the document where they stay. A piece does not repeat words of its own."""
    firsts = _stored(
        pieces.groupBy("digest").agg(F.min(F.struct("doc_id", "text_key", "begin")).alias("first"), F.count("*").alias("times"))
        .where("times > 1").select("digest", "first"), "first-places")
    later = pieces.join(firsts, "digest").where(
        "not (doc_id <=> first.doc_id and text_key = first.text_key and begin < first.begin + until - begin)")
    return _stored(later.select(
        "doc_id", "text_key", "begin", "until", "start", "end", F.col("first.doc_id").alias("kept_doc_id")), "later-pieces")


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text_key, start, end, n_words, kept_doc_id)`` of every passage to remove.

    Offsets count characters of the original text, ends are exclusive.
    ``kept_doc_id`` is the document that keeps the passage's beginning, possibly
    the same one. ``text_key`` is a hash of the whole text. Rows that agree in
    id and text count as one document and are treated alike. Null and empty
    texts have no passages. Rows without an id rank first.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    pieces = _stored(texts.mapInArrow(_cutter(min_words), PIECE), "text-pieces")
    stretches = pieces.where("least is not null")
    # Stretches that differ but may have runs in common, and those so long that they may repeat themselves.
    mixed = stretches.groupBy("least").agg(
        F.min("digest").alias("one"), F.max("digest").alias("other"), F.max(F.col("until") - F.col("begin")).alias("longest"),
    ).where(f"one <> other or longest >= {2 * min_words}").select("least")
    edges = stretches.join(mixed, "least").groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_key", "begin", "until")).alias("edge")).select("edge.*")
    edges = _stored(
        edges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "until")).alias("stretches")), "edge-stretches")
    own = texts.withColumnRenamed("doc_id", "own_id").join(edges, "text_key").where(
        "own_id <=> doc_id").select("doc_id", "text_key", "text", "stretches")
    runs = _stored(own.mapInArrow(_run_cutter(min_words), PIECE), "word-runs")

    later = _later(pieces).unionByName(_later(runs))
    document = Window.partitionBy("doc_id", "text_key").orderBy("begin", "until")
    before = F.max("until").over(document.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("apart", F.when(F.col("begin") <= before, 0).otherwise(1))
    return (
        apart.withColumn("passage", F.sum("apart").over(document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_key", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"),
             (F.max("until") - F.min("begin")).cast("long").alias("n_words"), F.min_by("kept_doc_id", "begin").alias("kept_doc_id"))
        .where(F.col("n_words") >= min_words)
        .select("doc_id", "text_key", "start", "end", "n_words", "kept_doc_id"))


def _without(spans: Column) -> Column:
    """``text`` without the characters of ordered spans."""
    def cut(so_far: Column, span: Column) -> Column:
        kept = F.substring("text", so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(span["end"].alias("at"), F.concat(so_far["text"], kept).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, cut, lambda end: F.concat(end["text"], F.substring("text", end["at"] + 1, F.length("text"))))


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and ``removed``: their spans in the original text."""
    passages = repeated_passages(documents, min_words).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    whole = documents.select(F.struct("*").alias("document"))
    text = F.col("document.text")
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_key"))
    found = whole.join(passages, same, "left").withColumn("text", text)
    cut = F.when(F.col("removed").isNull(), F.col("text")).otherwise(_without(F.col("removed")))
    kept = [F.col(f"document.`{name}`") for name in documents.columns if name not in ("text", "removed")]
    return found.select(*kept, cut.alias("text"), F.coalesce("removed", F.array().cast(SPANS)).alias("removed"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents repeat from earlier ones, with their places and the document that keeps them."""
    return repeated_passages(Tables(spark, root).documents).drop("text_key")
