"""KPI history over a range of weekly batches, computed incrementally.

A history store is a folder with three tables:

* ``kpi_all``    stacked KPI rows, appended per run and partitioned by
                 ``batch_date`` and ``run_id``;
* ``completed``  one record per (batch_date, run_id) written *after* that run's
                 rows, with the names and latest landing of the batch's input files;
* ``kpi_all_weeks``  the history over the requested range, written whole as
                 a new version on each run.

A week is (re)computed only when it has no completed run or when its input files
changed since its last run. Readers take, per week, the rows of its latest
completed run, so a run stopped half-way leaves no trace and a restart yields
the same history. Nothing is deleted: superseded runs are simply never read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from typing import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.dates import batch_calendar, calendar_dates, week_label
from procurelens.functions.rules import DEFAULT_RULES, CommentRule
from procurelens.operators import kpis
from procurelens.operators.snapshots import first_by
from procurelens.plans.weekly import WeeklyInputs, for_batches, kpi_all_frame
from procurelens.session import work_folder
from procurelens.sources.sinks import VersionedTable, append_partitioned
from procurelens.sources.tables import Tables

DEFAULT_START = dt.date(2025, 12, 29)
DEFAULT_END = dt.date(2026, 6, 22)
HISTORY_COLUMNS = ("week",) + kpis.STACKED_COLUMNS


class HistoryStore:
    """Paths and readers of one history store folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.kpi_all = f"{self.path}/kpi_all"
        self.completed = f"{self.path}/completed"
        self.history = f"{self.path}/kpi_all_weeks"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def completed_runs(self) -> DataFrame:
        df = self._read(self.completed)
        if df is None:
            return self.spark.createDataFrame(
                [], "batch_date date, run_id bigint, inputs_landed timestamp_ntz, input_files array<string>"
            )
        return df

    def latest_runs(self) -> DataFrame:
        """The latest completed run of each batch date."""
        return first_by(
            self.completed_runs(), ["batch_date"], [F.col("run_id").desc()]
        )

    def current_rows(self, batch_dates: DataFrame | None = None) -> DataFrame:
        """Stacked KPI rows of each week's latest completed run."""
        rows = self._read(self.kpi_all)
        if rows is None:
            return self.spark.createDataFrame([], ", ".join(
                f"{c} {'date' if c == 'batch_date' else 'string' if c in kpis.KPI_KEY else 'bigint'}"
                for c in kpis.STACKED_COLUMNS
            ))
        runs = self.latest_runs().select("batch_date", "run_id")
        if batch_dates is not None:
            runs = runs.join(batch_dates, "batch_date", "left_semi")
        return rows.join(runs, ["batch_date", "run_id"], "left_semi").select(*kpis.STACKED_COLUMNS)


def input_marks(inputs: WeeklyInputs) -> DataFrame:
    """The input files of each batch, ``<table>/<file>``, and the latest landing of their rows."""
    landed = None
    for name in ("po_lines", "buyer_comments", "quality_notes"):
        rows = getattr(inputs, name).select("batch_date", F.concat(F.lit(f"{name}/"), "source_file").alias("file"), "loaded_at")
        landed = rows if landed is None else landed.unionByName(rows)
    return landed.groupBy("batch_date").agg(
        F.max("loaded_at").alias("inputs_landed"), F.array_sort(F.collect_set("file")).alias("input_files"))


def stale_batches(store: HistoryStore, calendar: DataFrame, marks: DataFrame) -> DataFrame:
    """Calendar weeks without a completed run, or whose input files or latest landing differ from those of their last run."""
    done = store.latest_runs().select(
        "batch_date", F.struct("inputs_landed", "input_files").alias("then"), F.lit(True).alias("done"))
    joined = calendar.join(marks, "batch_date", "left").join(done, "batch_date", "left").withColumn(
        "input_files", F.coalesce("input_files", F.array().cast("array<string>")))
    changed = F.col("done").isNull() | ~F.col("then").eqNullSafe(F.struct("inputs_landed", "input_files"))
    return joined.where(changed).select("batch_date", "inputs_landed", "input_files")


def record_run(
    spark: SparkSession, store: "HistoryStore", rows: DataFrame, weeks: Sequence[tuple]
) -> int:
    """Append one run's stacked rows for some weeks, then record those weeks
    (``(batch_date, inputs_landed, input_files)``) as completed by it."""
    run_id = time.time_ns()
    append_partitioned(rows.withColumn("run_id", F.lit(run_id)), store.kpi_all, ["batch_date", "run_id"])
    record = spark.createDataFrame(
        [(d, run_id, landed, files) for d, landed, files in weeks],
        "batch_date date, run_id bigint, inputs_landed timestamp_ntz, input_files array<string>",
    )
    append_partitioned(record, store.completed, ["batch_date"])
    return run_id


def update_history(
    spark: SparkSession,
    inputs: WeeklyInputs,
    store: HistoryStore,
    batch_dates: Sequence[dt.date],
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
) -> list[dt.date]:
    """Compute the stale weeks among ``batch_dates`` in one plan, append their
    rows, then record them as completed. Returns the recomputed weeks."""
    if not batch_dates:
        return []
    calendar = spark.createDataFrame([(d,) for d in batch_dates], "batch_date date")
    marks = input_marks(WeeklyInputs(
        for_batches(inputs.po_lines, batch_dates),
        for_batches(inputs.buyer_comments, batch_dates),
        for_batches(inputs.quality_notes, batch_dates),
        inputs.pep_programs,
        inputs.supplier_owners,
    ))
    # One row per stale week: bounded by the calendar, not by the data.
    stale = stale_batches(store, calendar, marks).collect()
    pending = sorted(r["batch_date"] for r in stale)
    if pending:
        week_inputs = WeeklyInputs(
            for_batches(inputs.po_lines, pending),
            for_batches(inputs.buyer_comments, pending),
            for_batches(inputs.quality_notes, pending),
            inputs.pep_programs,
            inputs.supplier_owners,
        )
        record_run(
            spark, store, kpi_all_frame(week_inputs, rules, expiry),
            [(r["batch_date"], r["inputs_landed"], r["input_files"]) for r in stale],
        )
    return pending


def history_frame(
    spark: SparkSession,
    inputs: WeeklyInputs,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
) -> DataFrame:
    """The KPI history over a range as one plan (no store): every calendar
    week's stacked rows tagged with its week label."""
    dates = calendar_dates(start, end)
    week_inputs = WeeklyInputs(
        for_batches(inputs.po_lines, dates),
        for_batches(inputs.buyer_comments, dates),
        for_batches(inputs.quality_notes, dates),
        inputs.pep_programs,
        inputs.supplier_owners,
    )
    return kpis.tag_week(kpi_all_frame(week_inputs))


def open_store(
    spark: SparkSession, path: str, inputs: WeeklyInputs,
    rules: Sequence[CommentRule] = DEFAULT_RULES, expiry: str = "elapsed",
) -> HistoryStore:
    """The store under ``path`` for these comment rules and lookups. Other rules
    or an edited lookup lead to another folder, where every week is computed anew."""
    marks = [
        table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
        for table in (inputs.pep_programs, inputs.supplier_owners)]
    settings = repr((list(map(tuple, rules)), expiry, list(map(tuple, marks))))
    return HistoryStore(spark, f"{path.rstrip('/')}/settings-{hashlib.sha256(settings.encode()).hexdigest()[:16]}")


def build_history(
    spark: SparkSession,
    inputs: WeeklyInputs,
    store_path: str,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
) -> DataFrame:
    """Bring the store up to date for the range and write its history table
    whole as a new version; returns the stored history."""
    store = open_store(spark, store_path, inputs, rules, expiry)
    dates = calendar_dates(start, end)
    update_history(spark, inputs, store, dates, rules, expiry)
    calendar = batch_calendar(spark, start, end)
    history = kpis.tag_week(store.current_rows(calendar)).select(*HISTORY_COLUMNS)
    table = VersionedTable(spark, store.history)
    table.write(history)
    return table.read().select(*HISTORY_COLUMNS)


def kpi_all_weeks(
    spark: SparkSession,
    root: str,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
    store_path: str | None = None,
    rules: Sequence[CommentRule] = DEFAULT_RULES,
    expiry: str = "elapsed",
) -> DataFrame:
    """KPI history over a date range, computing only weeks not yet done.

    Without ``store_path`` a new store is made under the session's checkpoint
    folder; pass a persistent path to keep completed weeks between runs."""
    path = store_path or work_folder(spark, "kpi-history")
    return build_history(spark, WeeklyInputs.load(spark, root), path, start, end, rules, expiry)


# Keywords that buyers write although the guideline does not know them.
EXTENDED_RULES = (
    CommentRule("DELAYED", "DELAYED", 14),
    *[rule._replace(validity=14) if rule.name == "SHIPPED" else rule for rule in DEFAULT_RULES],
    CommentRule("ONGOING", "ONGOING", 30),
    CommentRule("SHIPPING", "SHIPPING", 14),
    CommentRule("BP-LOGISTICS", "BP-LOGISTICS", 30),
    CommentRule("DELIVERED", "DELIVERED", 7),
)


def kpi_history_own_rules(
    spark: SparkSession, root: str, rules: Sequence[CommentRule] = EXTENDED_RULES, store_path: str | None = None
) -> DataFrame:
    """KPI history under the user's own comment rules."""
    return kpi_all_weeks(spark, root, store_path=store_path, rules=rules)


def pending_weeks(
    spark: SparkSession,
    tables: Tables,
    completed: DataFrame,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
) -> DataFrame:
    """Weeks of the range not yet completed, with presence of their exports."""
    calendar = batch_calendar(spark, start, end)
    po_weeks = tables.po_lines.select("batch_date").distinct().withColumn("has_po_export", F.lit(True))
    qn_weeks = tables.quality_notes.select("batch_date").distinct().withColumn("has_qn_export", F.lit(True))
    return (
        calendar.join(completed.select("batch_date"), "batch_date", "left_anti")
        .join(po_weeks, "batch_date", "left")
        .join(qn_weeks, "batch_date", "left")
        .select(
            "batch_date",
            week_label("batch_date").alias("week"),
            F.coalesce(F.col("has_po_export"), F.lit(False)).alias("has_po_export"),
            F.coalesce(F.col("has_qn_export"), F.lit(False)).alias("has_qn_export"),
        )
    )


DEFAULT_COMPLETED = (dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 3, 2))


def pending_batches(
    spark: SparkSession,
    root: str,
    start: dt.date | str = DEFAULT_START,
    end: dt.date | str = DEFAULT_END,
    completed: Iterable[dt.date] | DataFrame = DEFAULT_COMPLETED,
) -> DataFrame:
    """Weeks of a history range that still need computing.

    ``completed`` is a list of dates or a DataFrame with ``batch_date`` such as
    ``HistoryStore.latest_runs()`` (weeks are recorded there only after their
    outputs are written)."""
    if not isinstance(completed, DataFrame):
        completed = spark.createDataFrame([(d,) for d in completed], "batch_date date")
    return pending_weeks(spark, Tables(spark, root), completed, start, end)
