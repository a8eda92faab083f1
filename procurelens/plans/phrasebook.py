"""Guideline keywords for free-text notes, looked up in how earlier notes were restated.

The phrases are whole earlier notes, so there are as many of them as notes.
Each is filed under its rarest run of eight characters, and a note is compared
only with phrases that are filed under one of its own runs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.rules import DEFAULT_RULES, CommentRule
from procurelens.operators import comments, snapshots
from procurelens.plans.weekly_sql import CLASSIFY_SELECT
from procurelens.session import stored
from procurelens.sources.tables import Tables

RUN = 8


def _runs(text: str, size: int) -> Column:
    """All runs of ``size`` characters; none in a shorter text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1)))
    return F.when(F.length(text) >= size, F.transform(starts, lambda at: F.substr(F.col(text), at, F.lit(size)))).otherwise(
        F.array().cast("array<string>"))


def _filed(phrases: DataFrame) -> DataFrame:
    """``(phrase_id, run)``: the run of eight characters under which each phrase of at least that length is found."""
    runs = phrases.select("id", F.explode(F.array_distinct(_runs("text", RUN))).alias("run"))
    shared = runs.groupBy("run").agg(F.count("*").alias("phrases"))
    rarest = runs.join(shared.hint("merge"), "run").groupBy("id").agg(F.min(F.struct("phrases", "run")).alias("rarest"))
    return rarest.select(F.col("id").alias("phrase_id"), "rarest.run")


def fitting_phrases(texts: DataFrame) -> DataFrame:
    """``(text, phrase, since)`` for every phrase that a text contains.

    ``texts(id, text, since)`` has every text once; those with ``since`` are
    phrases. Empty phrases fit nowhere.
    """
    known = texts.where("since is not null and text <> ''")
    # Runs are many times larger than the texts they are cut from, which Spark's size estimates do not show:
    # without the hint, it would send all of them to every node.
    runs = texts.select("id", F.explode(F.array_distinct(_runs("text", RUN))).alias("run"))
    pairs = runs.join(_filed(known).hint("merge"), "run").select("id", "phrase_id")
    # Phrases of fewer than eight characters are their own run.
    short = stored(known.where(F.length("text") < RUN).select(F.col("id").alias("phrase_id"), F.col("text").alias("run")), "short-phrases")
    parts = F.array_distinct(F.concat(*[_runs("text", size) for size in range(1, RUN)]))
    pairs = pairs.unionByName(texts.select("id", F.explode(parts).alias("run")).join(short, "run").select("id", "phrase_id"))
    # Only numbers travel with the runs; the texts are fetched for the few pairs that are left.
    phrases = texts.select(F.col("id").alias("phrase_id"), F.col("text").alias("phrase"), "since")
    found = pairs.join(phrases, "phrase_id").join(texts.select("id", "text"), "id")
    return found.where(F.contains("text", "phrase")).select("text", "phrase", "since")


def _with_category(chosen: DataFrame, ruled: DataFrame, rules: Sequence[CommentRule]) -> DataFrame:
    """Add the rule to which most notes with the chosen phrase were restated before ``batch_date``, and how many.

    Choices and notes of a phrase are put in one order, in which each choice
    looks back at running counts of the rules.
    """
    names = sorted({rule.name for rule in rules})
    notes = ruled.groupBy(F.col("text").alias("phrase"), "batch_date", "rule").agg(F.count("*").alias("notes"))
    both = notes.unionByName(chosen.select("phrase", "batch_date").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("phrase").orderBy(F.unix_date("batch_date")).rangeBetween(Window.unboundedPreceding, -1)
    counts = [F.struct(F.coalesce(F.sum(F.when(F.col("rule") == name, F.col("notes"))).over(earlier), F.lit(0)).alias("times"),
                       F.lit(-place).alias("place"), F.lit(name).alias("category")) for place, name in enumerate(names)]
    most = both.withColumn("most", F.array_max(F.array(*counts))).where("rule is null")
    return chosen.join(most.select("phrase", "batch_date", "most.category", "most.times"), ["phrase", "batch_date"])


def suggest_keywords(restated_comments: DataFrame, rules: Sequence[CommentRule] = DEFAULT_RULES) -> DataFrame:
    """One row for each note with the longest earlier ``phrase`` in it, the ``category`` that phrase stood for, and how many ``times``.

    Only notes of earlier batches count, so new batches never change what was
    suggested before. Case is ignored. Notes without a fitting phrase have nulls.
    """
    landed = snapshots.landed_once(comments.classify(restated_comments, "restated", rules))
    notes = stored(landed.select("source_file", "source_row", "batch_date", "comment", F.lower("comment").alias("text"), "rule"), "restated-notes")
    # A text that is used very often has one row here, with at most one date for each batch.
    texts = stored(notes.where("text is not null").groupBy("text").agg(
        F.collect_set("batch_date").alias("batches"), F.min(F.when(F.col("rule").isNotNull(), F.col("batch_date"))).alias("since"),
    ).withColumn("id", F.monotonically_increasing_id()), "note-texts")
    asked = texts.select("text", F.explode("batches").alias("batch_date"))
    fits = asked.join(fitting_phrases(texts), "text").where("since < batch_date")
    longest = fits.groupBy("text", "batch_date").agg(F.min(F.struct((-F.length("phrase")).alias("length"), "phrase")).alias("longest"))
    chosen = stored(longest.select("text", "batch_date", "longest.phrase"), "chosen-phrases")
    found = _with_category(chosen, notes.where("rule is not null"), rules)
    return notes.join(found, ["text", "batch_date"], "left").select(
        "source_file", "source_row", "batch_date", "comment", "phrase", "category", "times")


def comment_phrasebook(spark: SparkSession, root: str) -> DataFrame:
    """Suggested keywords for all free-text notes."""
    return suggest_keywords(Tables(spark, root).read("restated_comments"))


COMMENT_PHRASEBOOK_SQL = f"""
WITH notes AS (
  SELECT * FROM restated_comments QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at) = 1
),
phrases AS (
  SELECT batch_date, phrase, rule FROM (
    SELECT *, {CLASSIFY_SELECT} FROM (SELECT batch_date, lower(comment) AS phrase, restated AS comment FROM notes))
  WHERE rule IS NOT NULL AND phrase <> ''
),
fits AS (
  SELECT n.source_file, n.source_row, p.phrase, p.rule AS category, count(*) AS times
  FROM notes n JOIN phrases p ON p.batch_date < n.batch_date AND contains(lower(n.comment), p.phrase)
  GROUP BY n.source_file, n.source_row, p.phrase, p.rule
  QUALIFY row_number() OVER (PARTITION BY n.source_file, n.source_row ORDER BY length(p.phrase) DESC, p.phrase, count(*) DESC, p.rule) = 1
)
SELECT n.source_file, n.source_row, n.batch_date, n.comment, f.phrase, f.category, f.times
FROM notes n LEFT JOIN fits f USING (source_file, source_row)
"""
