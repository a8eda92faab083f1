"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct shingles have at least
``min_percent`` percent of their union in common.

1. Every document gets 64 bands, each made of six minima of its shingle hashes.
   Documents with a band in common fall into one cluster. A pair at 80 percent
   shares no band with a probability below one in a hundred million, and
   documents that only have a passage in common rarely share one. For lower
   percentages the minima are dealt to more and shorter bands, which keeps
   that probability.
2. Shingles are hashed into 64 groups, so that a document becomes a point of
   group counts. An R-tree over the points of a cluster keeps the largest count
   of each group and the least size in each node. Two sets have at most the sum
   of the smaller counts in common, which rules out most nodes and points.
3. Surviving pairs are compared on the whole sets, unless a chain of links has
   joined them already. So a large group of copies costs about one comparison
   for each copy.

Documents with equal sets are compared once. A cluster with many shingles is dealt to blocks
that share some of its documents; those that the largest group of links does
not reach are then compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.words import mix, shingle_hashes, text_bytes, word_hashes
from procurelens.operators.components import connected_components
from procurelens.session import stored
from procurelens.sources.tables import Tables

BANDS, BAND_MINIMA = 64, 6
GROUPS = 64
NODE_POINTS = 16
# Shingles that one block of a cluster holds, about 2 MB of hashes.
BLOCK_SHINGLES = 200_000
# Documents of a large cluster that each of its blocks gets.
SHARED_DOCUMENTS = 64

_RANDOM = np.random.default_rng(5)
_FLIPS, _FACTORS = _RANDOM.integers(0, 2**32, (2, BANDS * BAND_MINIMA, 1), dtype=np.uint32)
_FACTORS |= np.uint32(1)
_WEIGHTS = _RANDOM.integers(0, 2**63, BAND_MINIMA, dtype=np.uint64) | np.uint64(1)
_BAND = _RANDOM.integers(0, 2**63, BANDS * BAND_MINIMA, dtype=np.uint64)


def band_minima(min_percent: int) -> int:
    """The most minima in a band with which a pair at ``min_percent`` is missed no more often than one at 80 percent."""
    for minima in range(BAND_MINIMA, 0, -1):
        if (1 - (min_percent / 100) ** minima) ** (BANDS * BAND_MINIMA // minima) <= (1 - 0.8**BAND_MINIMA) ** BANDS:
            return minima
    raise ValueError(f"pairs at {min_percent} percent cannot be found reliably")


def _bands(shingles: np.ndarray, minima: int) -> np.ndarray:
    """Keys of a set; a key depends on the least hashes under ``minima`` orders."""
    least = np.full(len(_FLIPS), 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(short), 1024):
        np.minimum(least, ((short[begin : begin + 1024] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    bands = len(least) // minima
    return mix((least[: bands * minima].reshape(bands, minima) * _WEIGHTS[:minima]).sum(axis=1, dtype=np.uint64) ^ _BAND[:bands])


def _profiler(size: int, minima: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for text in text_bytes(batch["text"]):
                shingles = np.unique(shingle_hashes(word_hashes(text), size))
                counts.append(len(shingles))
                keys.append(mix(shingles).sum(dtype=np.uint64).view(np.int64))
                bands.append(_bands(shingles, minima).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands"])

    return profile


class CountTree:
    """R-tree over group counts that finds the sets which may reach a similarity."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, min_percent: int):
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        self.percent = min_percent
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > NODE_POINTS:
            most, least = self.levels[-1]
            firsts = np.arange(0, len(most), NODE_POINTS)
            self.levels.append((np.maximum.reduceat(most, firsts), np.minimum.reduceat(least, firsts)))

    def near(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Positions of all points whose summed smaller counts allow the similarity."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            shared = np.minimum(most[nodes], counts).sum(axis=1)
            nodes = nodes[(100 + self.percent) * shared >= self.percent * (least[nodes] + size)]
            if depth:
                nodes = (nodes[:, None] * NODE_POINTS + np.arange(NODE_POINTS)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def _linker(size: int, min_percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links within one block: seekers are compared with all, parts already joined are not."""

    def link(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        texts = (text for chunk in block["text"].chunks for text in text_bytes(chunk))
        sets = [np.unique(shingle_hashes(word_hashes(text), size)) for text in texts]
        sizes = np.array([len(s) for s in sets])
        counts = np.array([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets])
        tree = CountTree(counts, sizes, min_percent)
        parts = block["part"].to_pylist()
        above = {part: part for part in parts}

        def root(part: int) -> int:
            while above[part] != part:
                above[part] = part = above[above[part]]
            return part

        links = []
        for i in np.flatnonzero(block["seeker"].to_numpy()).tolist():
            for j in tree.near(counts[i], sizes[i]).tolist():
                a, b = root(parts[i]), root(parts[j])
                if a != b:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= min_percent * (sizes[i] + sizes[j] - shared):
                        above[max(a, b)] = min(a, b)
                        links.append((parts[i], parts[j]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return link


def similar_documents(documents: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. A text with fewer words than a shingle is one shingle. A null or
    empty text links with nothing and keeps its own id. Repeated rows give
    repeated results. Rows without an id take part and get the smallest id of
    their group, or null. Other columns are ignored. Percentages below 5 raise
    an error.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    profiles = stored(
        texts.mapInArrow(_profiler(shingle_words, band_minima(min_percent)),
                         "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>"),
        "shingle-profiles")
    sets = stored(
        profiles.where("n_shingles > 0").groupBy("set_key").agg(
            F.min(F.struct("doc_id", "text_key")).alias("sample"),
            F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "shingle-sets")

    banded = sets.select("set_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last")).where("hub <> last")
    clusters = connected_components(banded.join(hubs, "band").select("set_key", "hub").distinct().toDF("a", "b"))

    links = _links(texts, sets, clusters, shingle_words, min_percent)
    groups = connected_components(links).toDF("set_key", "group")
    named = profiles.where("n_shingles > 0").select("doc_id", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "set_key", F.coalesce("group", "set_key").alias("group"))
    names = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    members = named.select("set_key", "group").distinct().join(names, "group").select("set_key", "component_id")
    return profiles.join(members, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def _links(texts: DataFrame, sets: DataFrame, clusters: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Enough links ``(a, b)`` between sets to connect all that links connect."""
    linker = _linker(shingle_words, min_percent)
    sized = clusters.toDF("set_key", "cluster").join(sets.select("set_key", "sample", "n_shingles"), "set_key")
    totals = sized.groupBy("cluster").agg(
        F.count("*").alias("members"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    place = F.xxhash64("set_key", F.lit("block"))
    located = sized.join(totals, "cluster").select(
        "cluster", "set_key", "n_shingles", "blocks", F.pmod(place, "blocks").alias("block"),
        (F.pmod(F.xxhash64("set_key"), "members") < SHARED_DOCUMENTS).alias("shared"),
        F.col("sample.doc_id").alias("doc_id"), F.col("sample.text_key").alias("text_key"))
    found = texts.withColumnRenamed("doc_id", "own_id").join(located, "text_key").where("own_id <=> doc_id")
    members = stored(found.drop("own_id", "doc_id", "text_key").dropDuplicates(["set_key"]), "cluster-texts")

    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = members.select(
        "cluster", "set_key", "text", F.explode(F.when(F.col("shared"), every_block).otherwise(F.array("block"))).alias("block"))
    links = stored(
        first.select("cluster", "block", "text", F.lit(True).alias("seeker"), F.col("set_key").alias("part"))
        .groupBy("cluster", "block").applyInArrow(linker, "a long, b long"),
        "shingle-links")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    parts = large.join(connected_components(links).toDF("set_key", "part"), "set_key", "left").withColumn(
        "part", F.coalesce("part", "set_key"))
    main = parts.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", "count").alias("main"))
    apart = parts.join(main, "cluster").where("part <> main")
    rounds = apart.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("rounds"))
    seekers = apart.join(rounds, "cluster").select(
        "cluster", F.explode(every_block).alias("block"), F.pmod(place, "rounds").alias("round"), "text",
        F.lit(True).alias("seeker"), "part")
    others = parts.join(rounds, "cluster").select(
        "cluster", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)).alias("round"), "text",
        F.lit(False).alias("seeker"), "part")
    more = seekers.union(others).groupBy("cluster", "block", "round").applyInArrow(linker, "a long, b long")
    return stored(links.union(more), "shingle-links")


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents, at five words and 80 percent."""
    return similar_documents(Tables(spark, root).documents)
