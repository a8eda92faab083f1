"""How each landed file changed the weekly KPIs.

An order line's share in the KPIs depends only on its own rows and comments, a
notification's only on its order position. So every key has a history of its
own: each landing may replace its row or add comments, which takes the old share
away and adds the new one. These signed changes add up to the KPIs, and tell
what they were at any earlier time.

When files arrive, only the orders that they name are looked at again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.flags import delivered_flag, in_grace_period
from procurelens.functions.dates import due_timestamp
from procurelens.operators import comments, enrich, snapshots
from procurelens.operators.kpis import KPI_KEY, MEASURES
from procurelens.plans.weekly import WeeklyInputs, for_batches, with_first_entries
from procurelens.plans.weekly_sql import KPI_WIDE_SQL
from procurelens.session import work_folder
from procurelens.sources.sinks import WeeklyTable
from procurelens.sources.tables import Tables

POSITION = ["batch_date", "po", "pos"]
LANDED = ("po_lines", "buyer_comments", "quality_notes")
CHANGE_KEY = ("batch_date", *KPI_KEY)
OWNER_KEY = ("supplier_id", "supplier", "pep")
# A correction that names at most so many orders is looked up by their numbers, which skips most of a sorted table.
LISTED_ORDERS = 1_000


def _by_table(inputs: WeeklyInputs, change) -> WeeklyInputs:
    """``inputs`` with ``change(table name, table)`` for the three landed tables."""
    return WeeklyInputs(*[change(name, getattr(inputs, name)) for name in LANDED], inputs.pep_programs, inputs.supplier_owners)


def _shares(events: DataFrame, key: list[str], measures: dict[str, Column]) -> DataFrame:
    """What each landing takes from and adds to the KPIs, by owner columns of a row.

    ``events`` have ``landing``, ``best`` (the row that landed, the greatest of a
    key stands) and counts. Each key has one event for each landing, so a group
    is no longer than the list of files of a week.
    """
    in_order = Window.partitionBy(*key).orderBy("landing")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = [name for name in events.columns if name not in (*key, "landing", "best")]
    now = events.select(*key, "landing", F.max("best").over(so_far).alias("best"),
                        *[F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in counts])
    share = F.when(F.col("best").isNotNull(), F.struct(
        *[F.col(f"best.{name}").alias(name) for name in OWNER_KEY],
        *[value.cast("long").alias(name) for name, value in measures.items()]))
    both = now.select(*key, "landing", share.alias("new")).withColumn("old", F.lag("new").over(in_order))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("share")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("share")))
    changed = both.where(~F.col("new").eqNullSafe(F.col("old"))).select("batch_date", "landing", F.inline(sides)).where("share is not null")
    return changed.groupBy("batch_date", "landing", *[F.col(f"share.{name}").alias(name) for name in OWNER_KEY]).agg(
        *[F.sum(F.col("sign") * F.col(f"share.{name}")).alias(name) for name in measures])


def _line_changes(inputs: WeeklyInputs) -> DataFrame:
    key = list(snapshots.SNAPSHOT_KEY)
    lines = inputs.po_lines.where("po is not null").withColumns({"delivered": delivered_flag(), "due": due_timestamp("date_stat")})
    latest = ["loaded_at", "source_file", "source_row"]
    landed = lines.select(*key, "landing", F.struct(
        *latest, *OWNER_KEY, snapshots.is_due_last_week().alias("is_due"), "delivered", snapshots.is_late().alias("is_late"),
        in_grace_period("date_doc", "batch_date").alias("in_grace")).alias("best"))
    notes = comments.count_by_line(inputs.buyer_comments, by=[*key, "landing"]).dropna(subset=key)
    events = landed.withColumns({"comments": F.lit(0), "in_time": F.lit(0)}).unionByName(
        notes.withColumn("best", F.lit(None).cast(landed.schema["best"].dataType)))
    # All events of a line meet in one task; of several rows in a landing, the greatest stands there as well.
    events = events.repartition(*key).groupBy(*key, "landing").agg(F.max("best").alias("best"), F.sum("comments").alias("comments"), F.sum("in_time").alias("in_time"))
    copies, none = F.greatest("comments", F.lit(1)), F.lit(0)
    return _shares(events, key, {
        "scheduled": F.when(F.col("best.is_due"), copies).otherwise(none),
        "delivered": F.when(F.col("best.is_due") & F.col("best.delivered"), copies).otherwise(none),
        "late": F.when(F.col("best.is_late"), copies).otherwise(none),
        "comment_valid": F.when(F.col("best.in_grace"), copies).otherwise(F.col("in_time")),
        "total_lines": copies,
    })


def _rejection_changes(inputs: WeeklyInputs) -> DataFrame:
    notes = snapshots.landed_once(inputs.quality_notes).dropna(subset=POSITION).groupBy(*POSITION, "landing").agg(F.count("*").alias("notes"))
    notified = inputs.po_lines.join(inputs.quality_notes.select(POSITION).distinct(), POSITION, "left_semi")
    first = F.struct(F.col("ev").isNotNull().alias("has_event"), (-F.col("ev")).alias("ev"), "loaded_at", "source_file", "source_row", *OWNER_KEY)
    order = [F.col("ev").asc_nulls_last(), *snapshots.latest_first()]
    landed = snapshots.first_by(notified, (*POSITION, "landing"), order).select(*POSITION, "landing", first.alias("best"))
    events = landed.join(notes, [*POSITION, "landing"], "full")
    return _shares(events, POSITION, {"rejections": F.col("notes")})


def kpi_changes(inputs: WeeklyInputs) -> DataFrame:
    """Signed changes of the six measures by ``batch_date``, KPI key and ``landing``.

    The three landed tables carry a column ``landing``: any value that sorts in
    the order in which their rows became known. Changes up to a landing sum to
    the KPIs that its rows and all before it give; those of all landings, to the
    present KPIs. Landings that change nothing have no row.
    """
    lines = enrich.attach_owner(enrich.attach_program(_line_changes(inputs), inputs.pep_programs), inputs.supplier_owners)
    rejections = with_first_entries(_rejection_changes(inputs), inputs)
    total = lines.unionByName(rejections, allowMissingColumns=True).where("supplier is not null and program is not null").groupBy(
        *CHANGE_KEY, "landing").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES])
    return total.where(" or ".join(f"{name} <> 0" for name in MEASURES))


def _by_measure(df: DataFrame, columns: list[str], values: dict[str, str]) -> DataFrame:
    """One row for each measure; ``values`` maps output names to the suffixes of the columns that they come from."""
    rows = [F.struct(F.lit(name).alias("measure"), *[F.col(name + suffix).alias(out) for out, suffix in values.items()]) for name in MEASURES]
    return df.select(*columns, F.inline(F.array(*rows)))


def kpi_restatements(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    """Weekly KPIs that changed after they were published.

    A week is published ``days`` days after its batch date, at 00:00, from what
    has landed by then. One row for each KPI key and measure whose value differs
    today; a key that one side lacks counts as 0 there.
    """
    late = F.col("loaded_at") >= F.date_add("batch_date", days).cast("timestamp_ntz")
    inputs = _by_table(WeeklyInputs.load(spark, root), lambda _, table: table.withColumn("landing", late))
    sums = {}
    for name in MEASURES:
        sums[f"{name}_published"] = F.sum(F.when(F.col("landing"), 0).otherwise(F.col(name)))
        sums[f"{name}_final"] = F.sum(name)
    both = kpi_changes(inputs).groupBy(*CHANGE_KEY).agg(*[value.cast("long").alias(name) for name, value in sums.items()])
    return _by_measure(both, list(CHANGE_KEY), {"published": "_published", "final": "_final"}).where("published <> final")


LEDGER = ("batch_date date, source_table string, source_file string, landed timestamp_ntz, supplier string, area string, "
          "buyer string, program string, measure string, change long")
LEDGER_COLUMNS = [column.split()[0] for column in LEDGER.split(", ")]


class ChangeLedger:
    """A stored ledger of KPI changes that grows as files land.

    ``changes`` holds one row for each file, KPI key and measure that it changed;
    ``files`` names the files that are in it, with the weeks that they touch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.changes = WeeklyTable(spark, f"{path}/changes", append=True)
        self.files = WeeklyTable(spark, f"{path}/files", append=True)

    def add_files(self, inputs: WeeklyInputs) -> int:
        """Enter all files of the landed tables that the ledger does not have, as landed after those it has.

        Only the orders that these files name are read. Returns the number of
        new files and weeks.
        """
        files = None
        for name in LANDED:
            found = getattr(inputs, name).groupBy("batch_date", "source_file").agg(F.max("loaded_at").alias("landed")).withColumn("source_table", F.lit(name))
            files = found if files is None else files.unionByName(found)
        whole = files.groupBy("source_table", "source_file").agg(F.max("landed").alias("landed"))
        files = files.drop("landed").join(whole, ["source_table", "source_file"])
        known = self.files.current()
        same = ["batch_date", "source_table", "source_file"]
        if known is not None:
            files = files.join(known.select(*same, F.lit(True).alias("known")), same, "left")
        else:
            files = files.withColumn("known", F.lit(None).cast("boolean"))
        new = files.where("known is null").drop("known")
        # The weeks of the new files: a part of the calendar.
        weeks = sorted(row[0] for row in new.select("batch_date").distinct().collect() if row[0])
        if not weeks:
            return 0
        landings = files.select(*same, F.struct(F.col("known").isNull().alias("new"), "landed", "source_table", "source_file").alias("landing"))
        tagged = _by_table(inputs, lambda name, table: for_batches(table, weeks).join(
            landings.where(F.col("source_table") == name).drop("source_table"), ["batch_date", "source_file"]))
        if known is not None:
            tagged = self._touched(tagged)
        changes = kpi_changes(tagged).where("landing.new").select(*CHANGE_KEY, "landing.*", *MEASURES)
        rows = _by_measure(changes, [*CHANGE_KEY, "source_table", "source_file", "landed"], {"change": ""}).where("change <> 0")
        self.changes.replace_weeks(rows.select(*LEDGER_COLUMNS), weeks)
        self.files.replace_weeks(new, weeks)
        return new.count()

    def _touched(self, tagged: WeeklyInputs) -> WeeklyInputs:
        """The rows of all orders that new files name."""
        orders = None
        for name in LANDED:
            found = getattr(tagged, name).where("landing.new and po is not null").select("batch_date", "po")
            orders = found if orders is None else orders.unionByName(found)
        orders = orders.distinct()
        few = [row[0] for row in orders.select("po").distinct().limit(LISTED_ORDERS + 1).collect()]
        if len(few) <= LISTED_ORDERS:
            return _by_table(tagged, lambda _, table: table.where(F.col("po").isin(few)))
        return _by_table(tagged, lambda _, table: table.join(orders, ["batch_date", "po"], "left_semi"))

    def read(self) -> DataFrame:
        rows = self.changes.current()
        return self.spark.createDataFrame([], LEDGER) if rows is None else rows.select(*LEDGER_COLUMNS)

    def kpis(self, until: dt.datetime | None = None) -> DataFrame:
        """Present KPIs by key and measure, or those that the files landed before ``until`` gave."""
        rows = self.read() if until is None else self.read().where(F.col("landed") < F.lit(until))
        return rows.groupBy(*CHANGE_KEY, "measure").agg(F.sum("change").alias("value")).where("value <> 0")


def kpi_change_ledger(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Which landed file changed which weekly KPI, and by how much. ``path`` is a ledger to continue."""
    ledger = ChangeLedger(spark, path or work_folder(spark, "kpi-ledger"))
    ledger.add_files(WeeklyInputs.load(spark, root))
    return ledger.read()


_AT_PUBLICATION = ",".join(
    f"{name} AS (SELECT * FROM main.{name} WHERE loaded_at < CAST(batch_date + INTERVAL 2 DAY AS TIMESTAMP))" for name in LANDED)

KPI_RESTATEMENTS_SQL = f"""
WITH present AS ({KPI_WIDE_SQL}), early AS ({KPI_WIDE_SQL.replace("WITH ", f"WITH {_AT_PUBLICATION},", 1)}),
measures AS (
  SELECT * FROM (UNPIVOT present ON {", ".join(MEASURES)} INTO NAME measure VALUE final)
), published AS (
  SELECT * FROM (UNPIVOT early ON {", ".join(MEASURES)} INTO NAME measure VALUE published)
)
SELECT batch_date, supplier, area, buyer, program, measure, coalesce(published, 0) AS published, coalesce(final, 0) AS final
FROM measures FULL JOIN published USING (batch_date, supplier, area, buyer, program, measure)
WHERE coalesce(published, 0) <> coalesce(final, 0)
"""
