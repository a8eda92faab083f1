"""Byte-pair encoding and decoding of whole texts with an existing tokenizer.

Long texts are cut anywhere into leaves, which are encoded in parallel. Leaves
are then joined in a tree. At each join, a window around the cut is encoded
again and grows until it agrees on a token with both sides; the tokens between
replace those that the cut has spoilt. Two neighbouring tokens depend on nothing
beyond them, so the result equals the encoding of the uncut text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from procurelens.sources.tables import Tables

LEAF_CHARS = 16_384
FIRST_WINDOW = 64
# Characters near a cut whose tokens never count as agreement: as many as the longest fixed token has.
GUARD = 16
# Words whose tokens a task remembers, at most.
REMEMBERED_WORDS = 300_000

WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
# A word of letters that no normalisation takes apart or joins, and the marks after it.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([.,;:!?]*)")


class Encoder:
    """Encodes a leaf word by word; tokens never reach across these spaces."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {"": b""}
        self.letters = self._letters()

    def _letters(self) -> dict[int, str] | None:
        """What the merge rules see of each letter, if the tokenizer treats letters alone and parts them from marks."""
        splitter, normalizer = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        if splitter is None or normalizer is None:
            return None

        def parts(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]

        seen = {ord(letter): "".join(parts(letter)) for letter in LETTERS}
        return seen if parts(f"{LETTERS}.,;:!?") == [LETTERS.translate(seen), ".,;:!?"] else None

    def _encode_word(self, word: str) -> bytes:
        if self.letters and (plain := PLAIN_WORD.fullmatch(word)):
            run, marks = plain[1].translate(self.letters), plain[2]
            if marks not in self.known:
                self.known[marks] = self._ids(marks)
            return np.array([token.id for token in self.tokenizer.model.tokenize(run)], dtype=np.int32).tobytes() + self.known[marks]
        return self._ids(word)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32).tobytes()

    @functools.cached_property
    def tokens(self) -> np.ndarray:
        return np.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())], dtype=object)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some tokens. A tokenizer without a decoder puts spaces between them."""
        if self.tokenizer.decoder is None:
            return " ".join(self.tokens[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def encode(self, text: str) -> np.ndarray:
        words = WORD.findall(text)
        try:
            packed = b"".join([self.known[word] for word in words])
        except KeyError:
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {"": b""}
            for word in words:
                if word not in self.known:
                    self.known[word] = self._encode_word(word)
            packed = b"".join([self.known[word] for word in words])
        return np.frombuffer(packed, dtype=np.int32)

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        """Text and tokens of two neighbouring pieces of a text."""
        (before, head), (after, tail) = left, right
        size = FIRST_WINDOW
        while True:
            a, b = before[-size:], after[:size]
            window = self._spans(a + b)
            start = (0, 0) if len(a) == len(before) else self._agree_left(a, head, window)
            end = (len(tail), len(window)) if len(b) == len(after) else self._agree_right(b, tail, window, len(a))
            if start and end and start[1] <= end[1]:
                middle = np.array([token for token, _, _ in window[start[1] : end[1]]], dtype=np.int32)
                return before + after, np.concatenate([head[: start[0]], middle, tail[end[0] :]])
            size *= 2

    def _spans(self, text: str) -> list[tuple[int, int, int]]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(token, *span) for token, span in zip(found.ids, found.offsets)]

    def _agree_left(self, text: str, tokens: np.ndarray, window: list) -> tuple[int, int] | None:
        """Where to end the left side and to begin in the window."""
        own = self._spans(text)
        places = {span: n for n, span in enumerate(window)}
        for n in range(len(own) - 1, -1, -1):
            rest = len(own) - n
            if rest > len(tokens) or own[n][0] != tokens[-rest]:
                return None
            if own[n][2] <= len(text) - GUARD and own[n] in places:
                return len(tokens) - rest, places[own[n]]
        return None

    def _agree_right(self, text: str, tokens: np.ndarray, window: list, shift: int) -> tuple[int, int] | None:
        """Where to begin the right side and to end in the window."""
        places = {span: n for n, span in enumerate(window)}
        for n, (token, begin, end) in enumerate(self._spans(text)):
            if end > len(text) - GUARD or n >= len(tokens) or token != tokens[n]:
                return None
            if begin >= GUARD and (token, begin + shift, end + shift) in places:
                return n + 1, places[token, begin + shift, end + shift] + 1
        return None

    def join_all(self, leaves: list[tuple[str, np.ndarray]]) -> tuple[str, np.ndarray]:
        """Join neighbours in pairs until one is left."""
        while len(leaves) > 1:
            pairs = [self.join(*leaves[n : n + 2]) for n in range(0, len(leaves) - 1, 2)]
            leaves = pairs + leaves[len(pairs) * 2 :]
        return leaves[0]


@functools.cache
def _encoder(file: str) -> Encoder:
    return Encoder(Tokenizer.from_file(SparkFiles.get(file)))


def _shared(spark: SparkSession, tokenizer_file: str) -> str:
    """Send a file to all executors; returns the name under which they find it."""
    spark.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rpartition("/")[2]


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``documents(doc_id, text)``: the tokens of its whole text.

    Ids equal those of the tokenizers library without added special tokens. A null
    or empty text has no tokens. Repeated rows and those without an id are
    encoded like any other.
    """
    file = _shared(documents.sparkSession, tokenizer_file)

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in batches:
            ids = _id_lists([encoder.encode(text.as_py()) for text in batch["text"]])
            kept = [name for name in batch.schema.names if name != "text" or "leaf" in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*[batch[name] for name in kept], ids], [*kept, "ids"])

    def join_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        parts = [(text.as_py(), np.array(ids.values, dtype=np.int32)) for text, ids in zip(leaves["text"], leaves["ids"])]
        _, ids = _encoder(file).join_all(parts)
        return pa.table({"doc_id": leaves["doc_id"][:1], "ids": _id_lists([ids])})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= LEAF_CHARS).mapInArrow(encode_leaves, "doc_id long, ids array<int>")
    count = F.ceil(F.length("text") / LEAF_CHARS).cast("int")
    leaves = (
        texts.where(F.length("text") > LEAF_CHARS)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("leaf"))
        .select("row", "doc_id", "leaf", F.substring("text", F.col("leaf") * LEAF_CHARS + 1, F.lit(LEAF_CHARS)).alias("text"))
        .repartition("row", "leaf"))
    long = leaves.mapInArrow(encode_leaves, "row long, doc_id long, leaf int, text string, ids array<int>").groupBy(
        "row").applyInArrow(join_leaves, "doc_id long, ids array<int>")
    return short.union(long)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``, which the tokenizers library decodes from ``ids``, special tokens included."""
    file = _shared(encoded.sparkSession, tokenizer_file)

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        for batch in batches:
            ids = batch["ids"].fill_null([]) if batch["ids"].null_count else batch["ids"]
            ends, tokens = ids.offsets.to_numpy(), ids.values.to_numpy()
            texts = [encoder.decode(tokens[begin:end]) for begin, end in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    plain = encoded.drop("text")
    return plain.mapInArrow(decode_ids, f"{plain._jdf.schema().toDDL()}, text string")


def word_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    file = tokenizer_file or word_tokenizer()
    decoded = decode(encode(Tables(spark, root).documents, file), file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
