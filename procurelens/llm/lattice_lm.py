"""Language-model scores from a lattice of subword pieces.

The pieces of an existing vocabulary get unigram probabilities from the training
text. A word's probability is the sum over all ways to cut it into pieces, which
a forward recursion in log space computes; a document's is the product over its
words and its end. A plain model of whole words is scored alongside.

Every distinct word is scored once. The most frequent words are sent to all
tasks, in a table of bounded size; the others are looked up by a join.
"""

from __future__ import annotations

import functools
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.toxicity import held_out
from procurelens.llm.words import text_bytes, word_hashes
from procurelens.session import stored
from procurelens.sources.tables import Tables

# Words that all tasks get with their scores, about 24 bytes each. Results do not depend on it.
FREQUENT_WORDS = 200_000
SMOOTHING = 0.5


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch, with their counts in training documents."""
    for batch in batches:
        learned: Counter[bytes] = Counter()
        others: set[bytes] = set()
        for text, training in zip(text_bytes(batch["text"]), batch["training"].to_pylist()):
            words = text.tobytes().lower().split()
            learned.update(words) if training else others.update(words)
        unseen = [word for word in others if word not in learned]
        yield pa.RecordBatch.from_arrays(
            [pa.array([*learned, *unseen], pa.binary()), pa.array([*learned.values(), *[0] * len(unseen)], pa.int64())],
            ["word", "count"])


@functools.cache
def _vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(path))


def _piece_bytes(vocabulary: sentencepiece.SentencePieceProcessor) -> dict[bytes, int]:
    """Ids of all pieces by their bytes; a space marks the beginning of a word. Every single byte has a piece."""
    plain = [i for i in range(len(vocabulary)) if not (vocabulary.IsControl(i) or vocabulary.IsUnknown(i))]
    single = {bytes([int(vocabulary.IdToPiece(i)[1:-1], 16)]): i for i in plain if vocabulary.IsByte(i)}
    return single | {vocabulary.IdToPiece(i).replace("▁", " ").encode(): i for i in plain if not vocabulary.IsByte(i)}


def _piece_counter(model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        totals = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            words = [word.decode("utf-8", "replace") for word in batch["word"].to_pylist()]
            for pieces, times in zip(vocabulary.Encode(words, num_threads=1), batch["count"].to_pylist()):
                for piece in pieces:
                    totals[piece] += times
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "count"])

    return count


def word_log10(word: bytes, pieces: dict[bytes, float], longest: int) -> float:
    """Logarithm of the summed probability of all ways to cut `` word`` into pieces."""
    word = b" " + word
    forward = [0.0] + [-math.inf] * len(word)
    for end in range(1, len(word) + 1):
        terms = [
            forward[begin] + pieces[part]
            for begin in range(max(0, end - longest), end)
            if (part := word[begin:end]) in pieces]
        most = max(terms)
        forward[end] = most + math.log10(sum(10 ** (term - most) for term in terms))
    return forward[-1]


def _word_scorer(pieces: dict[bytes, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    longest = max(map(len, pieces))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            hashes = word_hashes(np.frombuffer(b" ".join(words), dtype=np.uint8)).view(np.int64)
            scores = pa.array([word_log10(word, pieces, longest) for word in words], pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch["count"], scores], ["word", "count", "log10"])

    return score


def _document_scorer(frequent: np.ndarray, values: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over a document's frequent words; its other words with how often each occurs."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sums, rare, times = [], [], [], []
            for text in text_bytes(batch["text"]):
                words = word_hashes(text).view(np.int64)
                at = np.searchsorted(frequent, words).clip(max=max(0, len(frequent) - 1))
                found = frequent[at] == words if len(frequent) else np.zeros(len(words), dtype=bool)
                sums.append(values[at[found]].sum(axis=0))
                others, count = np.unique(words[~found], return_counts=True)
                lengths.append(len(words))
                rare.append(others)
                times.append(count)
            known, base, log10 = np.array(sums).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(known), pa.array(base), pa.array(log10),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_words", "known", "base", "log10", "rare", "times"])

    return score


def score_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Log10 probabilities of every row of ``documents(doc_id, text, training)``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens
    are the words, A-Z as a-z, and one end for each text. ``base_score`` comes
    from smoothed counts of whole tokens, ``score`` from the lattice. Only rows
    with ``training`` teach the models. Null texts count as empty; an empty
    text has just its end. Repeated rows and those without an id are scored
    like any other. ``model_file`` is a sentencepiece model with a piece for every byte.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(model_file)
    model = model_file.rpartition("/")[2]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "training")
    words = stored(
        texts.select("text", "training").mapInArrow(_count_words, "word binary, count long")
        .groupBy("word").agg(F.sum("count").alias("count")), "corpus-words")
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    ends = texts.where("training").count()
    n_tokens, n_distinct = totals[0] + ends, totals[1] + (ends > 0)

    by_bytes = _piece_bytes(sentencepiece.SentencePieceProcessor(model_file=model_file))
    found = words.where("count > 0").mapInArrow(_piece_counter(model), "piece long, count long")
    counts = dict(found.groupBy("piece").agg(F.sum("count")).collect())
    total = math.log10(sum(counts.get(i, 0) + SMOOTHING for i in by_bytes.values()) + ends + SMOOTHING)
    pieces = {part: math.log10(counts.get(i, 0) + SMOOTHING) - total for part, i in by_bytes.items()}

    def base(count):
        return F.log10((count + F.lit(0.5)) / F.lit(n_tokens + 0.5 * (n_distinct + 1)))

    scored = stored(
        words.mapInArrow(_word_scorer(pieces), "word long, count long, log10 double").select(
            "word", (F.col("count") > 0).cast("double").alias("known"), base(F.col("count")).alias("base"), "log10", "count"),
        "word-scores")
    head = scored.where("count > 0").orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).select("word", "known", "base", "log10").collect()
    head.sort()
    frequent = np.array([row[0] for row in head], dtype=np.int64)
    values = np.array([row[1:] for row in head], dtype=float).reshape(-1, 3)

    partly = stored(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            _document_scorer(frequent, values),
            "row long, doc_id long, n_words long, known double, base double, log10 double, rare array<long>, times array<long>"),
        "document-scores")
    rare = partly.select("row", F.explode(F.arrays_zip("rare", "times")).alias("word")).select("row", "word.rare", "word.times")
    rest = rare.join(scored, rare["rare"] == scored["word"]).groupBy("row").agg(
        *[F.sum(F.col("times") * F.col(name)).alias(f"rare_{name}") for name in ("known", "base", "log10")])

    def both(name):
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))

    end = math.log10(ends + SMOOTHING) - total
    return partly.join(rest, "row", "left").select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"), (both("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (both("base") + base(F.lit(ends))).alias("base_score"),
        (both("log10") + F.lit(end)).alias("score"))


def document_likelihood(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Lattice and word-model scores of all documents; a fifth of them, marked ``held_out``, teaches nothing."""
    apart = held_out(5, 1)
    documents = Tables(spark, root).documents.select("doc_id", "text", (~apart).alias("training"))
    scored = score_documents(documents, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
