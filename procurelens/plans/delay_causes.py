"""What buyers give as the cause of late order lines, and whether they said so in time."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.rules import DEFAULT_RULES, CommentRule
from procurelens.operators import comments, snapshots
from procurelens.operators.snapshots import LINE_KEY, SNAPSHOT_KEY
from procurelens.plans.weekly_sql import CLASSIFY_SELECT, LINES_CTE
from procurelens.sources.tables import Tables

NO_RULE, NO_COMMENT = "no rule", "no comment"


def weekly_causes(po_lines: DataFrame, buyer_comments: DataFrame, rules: Sequence[CommentRule] = DEFAULT_RULES) -> DataFrame:
    """Every order line of every batch with its ``cause`` and whether it is ``late``.

    The cause is the rule of the line's last comment in the batch. Comments are
    read by their rules before they are shuffled, so their text stays behind.
    """
    written = buyer_comments.where(F.col("source_file").contains(comments.COMMENT_FILE_MARK) & F.col("comment").isNotNull())
    said = comments.classify(written.dropna(subset=list(SNAPSHOT_KEY)), rules=rules).select(
        *SNAPSHOT_KEY, "loaded_at", "source_file", "source_row", F.coalesce("rule", F.lit(NO_RULE)).alias("cause"))
    last = snapshots.first_by(said, SNAPSHOT_KEY, snapshots.latest_first()).select(*SNAPSHOT_KEY, "cause")
    lines = snapshots.with_due(snapshots.with_delivered(snapshots.weekly_lines(po_lines)))
    return (lines.select(*SNAPSHOT_KEY, "supplier_id", snapshots.is_late().alias("late"))
            .join(last, list(SNAPSHOT_KEY), "left").fillna(NO_COMMENT, "cause"))


def causes_by_supplier(causes: DataFrame) -> DataFrame:
    """``(supplier_id, cause, late_weeks, lines, announced)`` of the late lines in ``weekly_causes``.

    A line counts as ``announced`` when it had the same cause in a batch before
    the first one in which it was late.
    """
    # At most one row for each line and cause from here on (more only where a line changes its supplier).
    by_line = causes.groupBy(*LINE_KEY, "cause", "supplier_id").agg(
        F.min("batch_date").alias("said"), F.min(F.when(F.col("late"), F.col("batch_date"))).alias("late"),
        F.count_if("late").alias("late_weeks"))
    said = F.min("said").over(Window.partitionBy(*LINE_KEY, "cause"))
    late = F.min("late").over(Window.partitionBy(*LINE_KEY))
    return by_line.withColumn("in_time", said < late).where("late_weeks > 0").groupBy("supplier_id", "cause").agg(
        F.sum("late_weeks").alias("late_weeks"), F.count("*").alias("lines"), F.count_if("in_time").alias("announced"))


def delay_causes(spark: SparkSession, root: str) -> DataFrame:
    """Causes of late lines per supplier over the whole history."""
    tables = Tables(spark, root)
    return causes_by_supplier(weekly_causes(tables.po_lines, tables.buyer_comments))


DELAY_CAUSES_SQL = f"""
WITH {LINES_CTE},
said AS (
  SELECT *, {CLASSIFY_SELECT} FROM buyer_comments WHERE contains(source_file, '.xlsx') AND comment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_date, po, pos, ev ORDER BY loaded_at DESC, source_file DESC, source_row DESC) = 1
),
causes AS (
  SELECT l.batch_date, l.supplier_id, (l.po, l.pos, l.ev)::VARCHAR AS line,
         coalesce(NOT l.delivered AND l.due < l.batch_date, false) AS late,
         CASE WHEN s.batch_date IS NULL THEN 'no comment' ELSE coalesce(s.rule, 'no rule') END AS cause
  FROM lines l LEFT JOIN said s ON s.batch_date = l.batch_date AND s.po = l.po AND s.pos = l.pos AND s.ev = l.ev
),
first_late AS (SELECT line, min(batch_date) AS batch_date FROM causes WHERE late GROUP BY line),
early AS (SELECT DISTINCT c.line, c.cause FROM causes c JOIN first_late f ON f.line = c.line AND c.batch_date < f.batch_date)
SELECT c.supplier_id, c.cause, count(*) AS late_weeks, count(DISTINCT c.line) AS lines, count(DISTINCT e.line) AS announced
FROM causes c LEFT JOIN early e ON e.line = c.line AND e.cause = c.cause
WHERE c.late GROUP BY c.supplier_id, c.cause
"""
