"""The history of order lines as periods in which nothing changed.

Most lines come back every week as they were. One row for each period keeps all
that the weekly exports said, and gives back the lines of any week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators.snapshots import LINE_KEY, weekly_lines
from procurelens.sources.tables import Tables

LANDING_COLUMNS = ("batch_date", "source_file", "source_row", "loaded_at")


def line_versions(po_lines: DataFrame) -> DataFrame:
    """Longest runs of successive batch dates in which a line was exported with equal values.

    Returns the line's key, ``valid_from``, ``valid_to``, ``is_current`` and all
    other exported columns. Nulls are equal to nulls. Of several rows of a line
    in a week, the latest landing stands. Batch dates without any row of
    ``po_lines`` don't exist, so they end no version.
    """
    exported = [name for name in po_lines.columns if name not in LANDING_COLUMNS]
    # One date for each week of the history.
    dates = sorted(row[0] for row in po_lines.select("batch_date").distinct().collect())
    week = F.array_position(F.lit(dates) if dates else F.array().cast("array<date>"), F.col("batch_date")).cast("int")
    weeks = F.col("weeks")
    # A run begins in a week without the week before, and ends in one without the next.
    begins = F.array_except(weeks, F.transform(weeks, lambda w: w + 1))
    ends = F.array_except(weeks, F.transform(weeks, lambda w: w - 1))
    # All rows of a line meet in one task, which picks those that stand and compares the weeks.
    equal = weekly_lines(po_lines.repartition(*LINE_KEY)).groupBy(*exported).agg(F.array_sort(F.collect_set(week)).alias("weeks"))
    runs = equal.withColumn("run", F.explode(F.arrays_zip(begins.alias("begins"), ends.alias("ends"))))

    def date_of(number: str):
        return F.element_at(F.lit(dates), F.col(number)) if dates else F.lit(None).cast("date")

    return runs.select(
        *LINE_KEY, date_of("run.begins").alias("valid_from"), date_of("run.ends").alias("valid_to"),
        (F.col("run.ends") == len(dates)).alias("is_current"), *[name for name in exported if name not in LINE_KEY])


def lines_of_week(versions: DataFrame, batch_date: dt.date) -> DataFrame:
    """The order lines as exported on a batch date, from their versions."""
    valid = F.lit(batch_date).between(F.col("valid_from"), F.col("valid_to"))
    return versions.where(valid).drop("valid_from", "valid_to", "is_current")


def po_line_versions(spark: SparkSession, root: str) -> DataFrame:
    """All order lines since the first export, one row for each period without a change."""
    return line_versions(Tables(spark, root).po_lines)


PO_LINE_VERSIONS_SQL = """
WITH weeks AS (SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS week FROM (SELECT DISTINCT batch_date FROM po_lines)),
lines AS (
  SELECT po, pos, ev, batch_date, week, struct_pack(pn, prchs_grp, pep, supplier_id, supplier, date_doc, date_del, date_stat, qty,
         qty_del, ack, net_price, final_delivery, date_grd, center, ack_text, pr) AS said
  FROM po_lines JOIN weeks USING (batch_date) WHERE po IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_date, po, pos, ev ORDER BY loaded_at DESC, source_file DESC, source_row DESC) = 1
),
compared AS (
  SELECT *, coalesce(week - 1 <> lag(week) OVER line OR said IS DISTINCT FROM lag(said) OVER line, true) AS is_new
  FROM lines WINDOW line AS (PARTITION BY po, pos, ev ORDER BY week)
),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY po, pos, ev ORDER BY week) AS version FROM compared)
SELECT po, pos, ev, min(batch_date) AS valid_from, max(batch_date) AS valid_to,
       max(week) = (SELECT max(week) FROM weeks) AS is_current, unnest(any_value(said))
FROM numbered GROUP BY po, pos, ev, version
"""
