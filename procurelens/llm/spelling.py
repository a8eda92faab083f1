"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into
the other; then the beginning and the end that they share make up all but one
letter of the longer word. Words are laid out as padded matrices of letters, and
blocks of them are compared at once.

Only words that share all but a few neighbouring letters meet in a block: the
place of the changed letter is searched in ranges, and where too many words
agree outside a range, it is cut into smaller ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.session import stored

MIN_LETTERS, MIN_COUNT = 7, 2
# A word is a variant of a near one that is so many times as frequent.
TIMES_AS_FREQUENT = 10
# Words that a task counts before it passes them on, and words that are compared in one block. Results depend on neither.
COUNTED_WORDS, BLOCK_WORDS = 500_000, 2_000

# Latin-1 letters, A-Z as a-z; everything else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pack() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(text.as_py().encode("latin-1", "replace").translate(_LETTERS).split())
            if len(counts) > COUNTED_WORDS:
                yield pack()
                counts.clear()
    yield pack()


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words in ``documents(text)``: runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z as a-z."""
    texts = documents.where("text is not null").select("text")
    return (texts.mapInArrow(_count, "word string, n long").where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _outside(begin: str, end: str) -> Column:
    """The letters of ``word`` outside a range, which is given for words of ``size`` letters; longer ones change one more."""
    return F.concat(F.expr(f"left(word, {begin})"), F.expr(f"right(word, greatest(0, size - {end}))"))


def _in_thirds(begin: Column | str, end: Column | str) -> Column:
    width = F.greatest(F.lit(1), F.ceil((F.col(end) - F.col(begin)) / 3)).cast("int")
    return F.explode(F.transform(
        F.sequence(F.col(begin), F.col(end) - 1, width),
        lambda at: F.struct(at.alias("from"), F.least(at + width, F.col(end)).alias("to"))))


def _candidates(words: DataFrame) -> DataFrame:
    """Groups of words that agree outside a range of letters; each has at most BLOCK_WORDS or a range of one letter."""
    ranges = words.select(
        "word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"),
    ).withColumns({"begin": F.lit(0), "end": F.col("size") + 1})
    found = None
    while True:
        ranges = ranges.withColumn("part", _in_thirds("begin", "end")).select(
            "word", "n", "size", F.col("part.from").alias("begin"), F.col("part.to").alias("end")
        ).withColumn("outside", _outside("begin", "end"))
        group = ["size", "begin", "end", "outside"]
        crowded = stored(ranges.groupBy(*group).count().where((F.col("count") > BLOCK_WORDS) & (F.col("end") - F.col("begin") > 1))
                         .drop("count"), "crowded-words")
        last = crowded.isEmpty()
        small = ranges if last else ranges.join(crowded, group, "left_anti")
        inside = F.expr("substr(word, begin + 1, length(word) - begin - greatest(0, size - end))")
        groups = small.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct(
            (-F.col("n")).alias("less"), "word", inside.alias("inside"), (F.length("word") > F.col("size")).alias("longer")))).alias("words"))
        groups = groups.where(F.size("words") > 1).select((F.col("end") - F.col("begin")).alias("width"), "words")
        found = groups if found is None else found.unionByName(groups)
        if last:
            return found
        ranges = stored(ranges.join(crowded, group, "left_semi").drop("outside"), "crowded-ranges")


def _matrix(words: list[bytes], width: int) -> np.ndarray:
    """One row of ``width`` bytes for each word, padded with zeros."""
    return np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), dtype=np.uint8).reshape(len(words), width)


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many first letters each row of ``left`` shares with each row of ``right``."""
    same = np.ones((len(left), len(right)), dtype=bool)
    length = np.zeros(same.shape, dtype=np.uint8 if left.shape[1] < 256 else np.int32)
    for at in range(left.shape[1]):
        same &= left[:, at, None] == right[None, :, at]
        length += same
    return length


def near_words(inside: list[bytes], longer: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each word of a group, the positions of the words near it, in blocks.

    ``inside`` are the letters in a range of ``width``, which starts with the
    first letter that differs; words with one letter more are ``longer``.
    """
    size = max(map(len, inside))
    forth, back = _matrix(inside, size), _matrix([word[::-1] for word in inside], size)
    step = 512
    for top in range(0, len(inside), step):
        rows = slice(top, top + step)
        begins = _agreeing(forth[rows], forth)
        lengths = np.array([len(word) for word in inside])
        most = np.maximum(lengths[rows, None], lengths[None, :])
        near = (begins < width) & (begins.astype(np.int32) + _agreeing(back[rows], back) >= most - 1)
        # Pairs of longer words belong to the groups of their own size.
        near &= ~(longer[rows, None] & longer[None, :])
        near[np.arange(near.shape[0]), np.arange(top, top + near.shape[0])] = False
        for at in np.flatnonzero(near.any(axis=1)):
            yield top + int(at), np.flatnonzero(near[at])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words are near each, and the first of them in the order of the group."""
    for batch in batches:
        words, counts, bests, best_counts = [], [], [], []
        for width, group in zip(batch["width"].to_pylist(), batch["words"]):
            less, names, inside, longer = (group.values.field(i) for i in range(4))
            names = names.to_pylist()
            letters = [text.encode("latin-1") for text in inside.to_pylist()]
            for at, near in near_words(letters, np.array(longer.to_pylist()), width):
                words.append(names[at])
                counts.append(len(near))
                bests.append(names[near[0]])
                best_counts.append(-less[int(near[0])].as_py())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(counts, pa.int64()), pa.array(bests, pa.string()), pa.array(best_counts, pa.int64())],
            ["word", "near", "best", "best_n"])


def _with_roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of ``forms(word, form)``: the end of the chain of forms. Every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                   F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """For every row of ``words(word, n)``, the more frequent word that it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the most
    frequent near word (of equally frequent ones, the first by code points) if
    it occurs at least ten times as often, else null; ``root`` is the last of
    the forms that follow from word to word, or the word itself. ``words`` are
    distinct and made of Latin-1 letters, and of at least MIN_LETTERS; an empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "words")
    near = _candidates(words).mapInArrow(_compare, "word string, near long, best string, best_n long")
    # The least of (-count, word) is the most frequent word.
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")
    found = stored(near.groupBy("word").agg(F.sum("near").alias("n_near"), best), "near-words")
    frequent = -F.col("best.less") >= TIMES_AS_FREQUENT * F.col("n")
    formed = stored(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _with_roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
