"""Benchmark decontamination by spaced-seed hashing.

A seed hashes the words at the fixed positions of a mask and ignores those in
between, so that a copy with some replaced words still shares seeds with the
original. Seeds of the benchmark items and of all documents are joined, and each
hit is verified by comparing the words around it one by one.

Words are runs of letters and digits in lower case; punctuation does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.session import stored
from procurelens.sources.tables import Tables

# 1: the word counts, 0: it may differ. Wherever one of 8 words, two of 10 or four of 20 differ, one mask still fits between.
MASKS = ("11111", "111011", "11010011")
# Shorter items are found by all of their words.
MASKED_ITEM_WORDS = 8
WHOLE_ITEMS = tuple("1" * size for size in range(1, MASKED_ITEM_WORDS))
# Length of the stretches that are compared (the whole item, if it is shorter), and the percentage of words that must agree.
COMPARED_WORDS = 20
MIN_PERCENT = 80
# Words of benchmark items joined in one pass over the documents, about. All tasks get these words and their seeds.
WORDS_PER_PASS = 1_000_000
ITEM_WORDS = 1_000


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _seeds(words: str, at: str, masks: tuple[str, ...]) -> Column:
    """One hash per mask of the words from position ``at`` on."""
    return F.array(*[
        F.xxhash64(F.lit(number), *[F.get(words, F.col(at) + k) for k, used in enumerate(mask) if used == "1"])
        for number, mask in enumerate(masks)])


def benchmark_parts(benchmark: DataFrame) -> DataFrame:
    """``(item_id, part, item)``: the words of every item, in parts of at most ITEM_WORDS words.

    Neighbouring parts overlap, so that each stretch of COMPARED_WORDS words lies in one part as a whole.
    """
    words = benchmark.select("item_id", F.filter(_words("text"), lambda w: w != "").alias("words"))
    shared = COMPARED_WORDS - 1
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - shared, F.lit(1)), F.lit(ITEM_WORDS - shared))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), ITEM_WORDS).alias("item"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, equal_words, item_words)`` for each document that repeats a benchmark item.

    Reported are documents with a stretch of COMPARED_WORDS words of an item (all
    words of a shorter item) of which at least MIN_PERCENT percent agree in
    place. ``equal_words`` counts the agreeing words of the whole item (of one part of
    ITEM_WORDS words, if it is longer), ``first_word`` is the position in the document where the
    item begins. Items of fewer than MASKED_ITEM_WORDS words count where all of their words
    follow each other. Null and empty texts are never reported. Repeated rows are
    reported once. Rows without an id are reported under a null id. Of equally long copies of
    an item in a document, the first is reported.
    """
    parts = stored(benchmark_parts(benchmark).withColumn("part", F.monotonically_increasing_id()), "benchmark-parts")
    n_words = parts.agg(F.sum(F.size("item"))).first()[0] or 0
    numbered = parts.where(F.size("item") > 0).select(
        "*", (F.size("item") < MASKED_ITEM_WORDS).alias("short"),
        F.pmod(F.xxhash64("part"), F.lit(max(1, -(-n_words // WORDS_PER_PASS)))).alias("pass"))
    passes = sorted(tuple(row) for row in numbered.select("short", "pass").distinct().collect())
    found = [
        _hits(documents, numbered.where((F.col("short") == short) & (F.col("pass") == n)), WHOLE_ITEMS if short else MASKS)
        for short, n in passes] or [_hits(documents, numbered, MASKS)]
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    best = hits.groupBy("doc_id", "item_id").agg(F.max(F.struct("equal_words", "before", "item_words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.equal_words", "best.item_words")


def _hits(documents: DataFrame, parts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Verified hits of one pass. All seeds of a document stay inside one scan; only hits leave it."""
    spans = F.array(*[F.lit(len(mask)) for mask in masks])
    item_seeds = (
        parts.select("part", "item", F.posexplode(F.sequence(F.lit(0), F.size("item"))).alias("at", "_"))
        .select("part", "at", F.size("item").alias("item_words"), F.posexplode(_seeds("item", "at", masks)).alias("mask", "seed"))
        .where(F.when(F.col("item_words") < MASKED_ITEM_WORDS, F.get(spans, F.col("mask")) == F.col("item_words"))
               .otherwise(F.col("at") + F.get(spans, F.col("mask")) <= F.col("item_words")) & (F.col("at") < F.col("item_words")))
        .select("part", "at", "item_words", "seed"))
    # The outer form keeps Spark from splitting every text a second time to drop empty ones.
    seeds = (
        documents.select("doc_id", _words("text").alias("words"))
        .select("doc_id", "words", F.explode_outer(F.sequence(F.lit(0), F.size("words") - 1)).alias("place"))
        .select("doc_id", "words", "place", F.explode_outer(_seeds("words", "place", masks)).alias("seed")))
    begin = F.col("place") - F.col("at")
    first = F.greatest(begin, F.lit(0))
    # A hit takes along only those words that lie against its item: Spark holds all hits of a text at once.
    hits = seeds.join(F.broadcast(item_seeds), "seed").select(
        "doc_id", "part", "at", begin.alias("begin"), (first - begin).alias("missing"),
        F.slice("words", first + 1, F.col("item_words") + begin - first).alias("words"),
    ).join(F.broadcast(parts.select("part", "item_id", "item")), "part")

    size = F.size("item")
    compared = F.least(size, F.lit(COMPARED_WORDS))
    # All stretches that hold the first word of the hit.
    low = F.greatest(F.lit(0), F.col("at") - COMPARED_WORDS + 1)
    high = F.least(F.col("at"), size - compared)

    def equal(first: Column, last: Column) -> Column:
        """Those positions of the item from ``first`` to ``last`` at which the document has the same word."""
        return F.filter(F.sequence(first, last), lambda k: (k >= F.col("missing")) & F.get("item", k).eqNullSafe(F.get("words", k - F.col("missing"))))

    def agrees(start: Column) -> Column:
        inside = F.filter("equal", lambda k: (k >= start) & (k < start + F.col("compared")))
        return 100 * F.size(inside) >= MIN_PERCENT * F.col("compared")

    return (
        hits.select("doc_id", "item_id", "words", "item", "begin", "missing", low.alias("low"), high.alias("high"), compared.alias("compared"))
        .withColumn("equal", equal(F.col("low"), F.col("high") + F.col("compared") - 1))
        .where(F.exists(F.sequence("low", "high"), agrees))
        .select("doc_id", "item_id", (-F.col("begin")).alias("before"), F.size(equal(F.lit(0), size - 1)).alias("equal_words"),
                size.alias("item_words")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat items of the benchmark table, with the item and the extent of the copy."""
    tables = Tables(spark, root)
    return contaminated_documents(tables.documents, tables.benchmark)
