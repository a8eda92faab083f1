"""Weekly files in which buyers comment on their open order lines.

A file lists the lines that the buyer is asked about, with what was last said about each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.operators import enrich, snapshots
from procurelens.operators.comments import COMMENT_FILE_MARK
from procurelens.operators.snapshots import LINE_KEY, SNAPSHOT_KEY
from procurelens.session import stored, work_folder
from procurelens.sources.sinks import CSV_OPTIONS
from procurelens.sources.tables import Tables

# What buyers see in a file, in the layout that comment folders are read in.
FILE_COLUMNS = {"po": "PO", "pos": "Pos", "ev": "Ev", "previous_comment": "OBS SOI"}


def with_previous_comment(lines: DataFrame, buyer_comments: DataFrame) -> DataFrame:
    """Add ``previous_comment`` and ``previous_batch``: the last comment on each line from a batch before its own.

    Lines and comments are put in one order and each line looks back, in one
    shuffle. Of all comments on a line in a batch only the latest takes part,
    so a group has at most two rows for each week. Both are null for lines
    without an earlier comment, and for those with a null key part.
    """
    written = F.col("source_file").contains(COMMENT_FILE_MARK) & F.col("comment").isNotNull()
    notes = snapshots.first_by(buyer_comments.where(written).dropna(subset=list(SNAPSHOT_KEY)), SNAPSHOT_KEY, snapshots.latest_first())
    notes = notes.select(*SNAPSHOT_KEY, F.struct("comment", "batch_date").alias("note"))
    keyed = lines.dropna(subset=list(SNAPSHOT_KEY)).select(*SNAPSHOT_KEY, F.struct(*lines.columns).alias("line"))
    both = keyed.unionByName(notes, allowMissingColumns=True)
    earlier = Window.partitionBy(*LINE_KEY).orderBy("batch_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Comments of the line's own batch don't count, so each is dated to the day after.
    dated = both.withColumn("batch_date", F.datediff(F.col("batch_date"), F.lit("1970-01-01")) + F.col("note").isNotNull().cast("int"))
    found = dated.withColumn("last", F.max(F.struct(F.col("note.batch_date").alias("batch"), F.col("note.comment").alias("comment"))).over(earlier))
    found = found.where("line is not null").select("line.*", F.col("last.comment").alias("previous_comment"), F.col("last.batch").alias("previous_batch"))
    return found.unionByName(lines.where(" or ".join(f"{name} is null" for name in SNAPSHOT_KEY)), allowMissingColumns=True)


def worklists(po_lines: DataFrame, buyer_comments: DataFrame, supplier_owners: DataFrame) -> DataFrame:
    """One row for each batch, buyer and undelivered line. A line is on the list of each buyer of its supplier."""
    lines = snapshots.with_delivered(snapshots.weekly_lines(po_lines)).where("not delivered")
    lines = with_previous_comment(lines.select(*SNAPSHOT_KEY, "supplier_id", "pn", "supplier", "date_stat"), buyer_comments)
    return enrich.attach_buyer_raw(lines, supplier_owners).select(
        "batch_date", "buyer", *LINE_KEY, "pn", "supplier", "date_stat", "previous_comment", "previous_batch")


def write_worklists(lists: DataFrame, path: str) -> None:
    """Write one CSV file for each week and buyer, in folders ``batch_date=.../buyer=...`` of a new ``path``.

    A file is sorted by line. Its columns are those of a comment file, so buyers can send it back filled in.
    """
    columns = [F.col(name).alias(title) for name, title in FILE_COLUMNS.items()]
    (lists.repartition("batch_date", "buyer").select("batch_date", "buyer", *columns)
     .sortWithinPartitions("batch_date", "buyer", "PO", "Pos", "Ev")
     .write.partitionBy("batch_date", "buyer").options(**CSV_OPTIONS).csv(path))


def buyer_comment_worklists(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """All weekly worklists, also written as files under ``path``."""
    tables = Tables(spark, root)
    lists = stored(worklists(tables.po_lines, tables.buyer_comments, tables.supplier_owners), "worklists")
    write_worklists(lists, path or work_folder(spark, "worklist-files"))
    return lists


BUYER_COMMENT_WORKLISTS_SQL = """
WITH lines AS (
  SELECT * FROM po_lines WHERE po IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_date, po, pos, ev ORDER BY loaded_at DESC, source_file DESC, source_row DESC) = 1
),
notes AS (
  SELECT * FROM buyer_comments
  WHERE contains(source_file, '.xlsx') AND comment IS NOT NULL AND po IS NOT NULL AND pos IS NOT NULL AND ev IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_date, po, pos, ev ORDER BY loaded_at DESC, source_file DESC, source_row DESC) = 1
)
SELECT l.batch_date, coalesce(o.buyer, 'external') AS buyer, l.po, l.pos, l.ev, l.pn, l.supplier, l.date_stat,
       n.comment AS previous_comment, n.batch_date AS previous_batch
FROM lines l
LEFT JOIN (SELECT DISTINCT supplier_id, coalesce(buyer, 'external') AS buyer FROM supplier_owners) o USING (supplier_id)
LEFT JOIN notes n ON n.po = l.po AND n.pos = l.pos AND n.ev = l.ev AND n.batch_date < l.batch_date
WHERE NOT (l.date_grd IS NOT NULL OR l.final_delivery IS NOT NULL OR coalesce(l.qty = l.qty_del, false))
QUALIFY row_number() OVER (PARTITION BY l.batch_date, coalesce(o.buyer, 'external'), l.po, l.pos, l.ev ORDER BY n.batch_date DESC NULLS LAST) = 1
"""
