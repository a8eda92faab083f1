"""Weekly snapshots of the landed exports.

Every landed row carries ``batch_date``, ``source_file``, ``source_row`` and
``loaded_at``. A file row can be landed more than once, and correction files
repeat order-line keys of their week; these operators turn the landed rows into
one clean snapshot per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import due_timestamp, last_week_bounds
from procurelens.functions.flags import delivered_flag

LINE_KEY = ("po", "pos", "ev")
SNAPSHOT_KEY = ("batch_date",) + LINE_KEY
COMMENT_FILE_MARK = ".xlsx"

# Order-line columns kept by the weekly flagged snapshot.
FLAGGED_COLUMNS = (
    "batch_date", "po", "pos", "ev", "supplier_id", "supplier", "pep", "date_doc",
    "date_stat", "qty", "qty_del", "date_grd", "final_delivery", "delivered",
)


def latest_first() -> list[Column]:
    """Order of precedence among rows of one key: latest landing wins, then the
    larger file name, then the larger row number."""
    return [F.col("loaded_at").desc(), F.col("source_file").desc(), F.col("source_row").desc()]


def first_by(df: DataFrame, keys: tuple[str, ...] | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    Planned as a ranking window with a group limit of 1: Spark runs a partial
    top-1 per key before the shuffle, so a key repeated many times sends one
    row per map task, not all its copies.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def landed_once(df: DataFrame) -> DataFrame:
    """Each landed file row once (by ``source_file, source_row``), keeping its
    earliest landing."""
    return first_by(
        df, ["source_file", "source_row"], [F.col("loaded_at").asc()]
    )


def weekly_lines(po_lines: DataFrame) -> DataFrame:
    """One row per ``(batch_date, po, pos, ev)``: the batch's export rows with a
    non-null ``po`` (each file's totals row is dropped); among several rows of a
    key the latest landing stands (ties: larger file name, then row)."""
    return first_by(po_lines.where(F.col("po").isNotNull()), SNAPSHOT_KEY, latest_first())


def with_delivered(lines: DataFrame) -> DataFrame:
    """Add the non-null ``delivered`` flag."""
    return lines.withColumn("delivered", delivered_flag())


def with_due(lines: DataFrame, name: str = "due") -> DataFrame:
    """Add the expected date read from ``date_stat`` (null when unreadable)."""
    return lines.withColumn(name, due_timestamp("date_stat"))


def flagged_lines(po_lines: DataFrame) -> DataFrame:
    """The weekly ``purchase_orders`` table: snapshot lines with ``delivered``.
    Delivered lines are kept."""
    return with_delivered(weekly_lines(po_lines)).select(*FLAGGED_COLUMNS)


def weekly_comments(buyer_comments: DataFrame, mark: str = COMMENT_FILE_MARK) -> DataFrame:
    """The batch's buyer comments: rows of files whose name contains ``mark``
    (case-sensitive, so ``.xlsx.bak`` counts and ``.XLSX`` does not), each
    landed file row once. Repeated and null keys stay."""
    return landed_once(buyer_comments.where(F.col("source_file").contains(mark)))


def weekly_notifications(quality_notes: DataFrame) -> DataFrame:
    """The weekly ``quality_notifications`` table: every landed row once."""
    return landed_once(quality_notes).select("batch_date", "qn_no", "po", "pos", "qty")


def is_late(as_of: Column | str = "batch_date") -> Column:
    """Undelivered line whose expected time is before the batch's 00:00.
    Requires ``delivered`` and ``due`` columns."""
    b = F.col(as_of) if isinstance(as_of, str) else as_of
    return ~F.col("delivered") & F.coalesce(F.col("due") < b.cast("timestamp_ntz"), F.lit(False))


def is_due_last_week(as_of: Column | str = "batch_date", closed: str = "both") -> Column:
    """Expected time in the week that closes on the Monday of the as-of date's week.

    ``closed="both"`` includes the closing Monday 00:00 (so a line due then
    counts in two weeks); ``closed="left"`` excludes it. Requires ``due``."""
    b = F.col(as_of) if isinstance(as_of, str) else as_of
    start, end = (day.cast("timestamp_ntz") for day in last_week_bounds(b))
    due = F.col("due")
    if closed == "both":
        cond = (due >= start) & (due <= end)
    elif closed == "left":
        cond = (due >= start) & (due < end)
    else:
        raise ValueError("closed must be 'both' or 'left'")
    return F.coalesce(cond, F.lit(False))
