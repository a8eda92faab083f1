"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before has kept. Its result is
written to the shared work folder and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import bpe, decontamination, importance, ngram_join, secrets
from procurelens.session import stored
from procurelens.sources.tables import Tables


def _numbered(documents: DataFrame) -> DataFrame:
    """``(row, document)``, stored: a number of its own for each row, since ids may be missing or repeated."""
    return stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "document.text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(stored(dropped.distinct(), "dropped-documents"), "row", "left_anti").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling towards the good ones keeps. Null and empty texts count as average."""
    return importance.good_documents(docs, Tables(spark, sf_dir).labels)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; one without an id only if none has any.

    Texts without words stay.
    """
    rows = _numbered(docs)
    groups = ngram_join.similar_documents(_texts(rows)).where("n_shingles > 0").select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    members = stored(groups.join(rows.select("row", "document.doc_id"), "row"), "near-copies")
    first = members.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).select("first.row")
    return _without(rows, members.join(first, "row", "left_anti").select("row"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item. Each row is judged by its own text, whatever its id."""
    rows = _numbered(docs)
    found = decontamination.contaminated_documents(_texts(rows), Tables(spark, sf_dir).benchmark)
    return _without(rows, found.select(F.col("doc_id").alias("row")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask and ``n_chars`` counted anew. Null texts stay null."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every document; null and empty texts have no tokens."""
    return bpe.encode(docs, bpe.word_tokenizer()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", mask_secrets),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of all documents that the stages keep."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
