"""Analytics over the weekly order-line snapshots: backlog, lateness, delivery
performance, reschedules, receipts and supplier structure.

All reports start from the clean weekly snapshot (one row per line and batch,
latest landing wins) and keep the week as a column, so every batch is handled
in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.functions.dates import receipt_date
from procurelens.functions.flags import safe_ratio
from procurelens.operators import enrich, snapshots
from procurelens.operators.components import connected_components
from procurelens.operators.ranking import dense_rank_desc
from procurelens.operators.snapshots import LINE_KEY, SNAPSHOT_KEY, is_due_last_week, is_late
from procurelens.plans.history import DEFAULT_END, DEFAULT_START, history_frame
from procurelens.plans.weekly import WeeklyInputs
from procurelens.session import stored
from procurelens.sources.tables import Tables


def snapshot(po_lines: DataFrame) -> DataFrame:
    """Weekly lines with ``delivered`` and the parsed expected time ``due``."""
    return snapshots.with_due(snapshots.with_delivered(snapshots.weekly_lines(po_lines)))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return snapshot(Tables(spark, root).po_lines)


def late_lines_aging(spark: SparkSession, root: str) -> DataFrame:
    """Late lines per week and supplier in aging buckets of days overdue."""
    late = _lines(spark, root).where(is_late())
    days = F.datediff(F.col("batch_date"), F.to_date("due"))
    bucket = (
        F.when(days <= 7, F.lit("1-7"))
        .when(days <= 30, F.lit("8-30"))
        .when(days <= 90, F.lit("31-90"))
        .otherwise(F.lit(">90"))
    )
    return late.groupBy("batch_date", "supplier_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")
    )


def open_backlog_value(spark: SparkSession, root: str) -> DataFrame:
    """Open quantity and value per week and program."""
    t = Tables(spark, root)
    open_lines = snapshot(t.po_lines).where(~F.col("delivered"))
    with_program = enrich.attach_program_raw(open_lines, t.pep_programs)
    remaining = F.when(
        F.col("qty").isNotNull(), F.greatest(F.col("qty") - F.coalesce(F.col("qty_del"), F.lit(0.0)), F.lit(0.0))
    )
    return with_program.groupBy("batch_date", "program").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.sum(remaining).alias("open_qty"),
        F.sum(F.col("net_price") * remaining).alias("open_value"),
    )


def buyer_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open, overdue and uncommented lines per week and buyer."""
    t = Tables(spark, root)
    open_lines = snapshot(t.po_lines).where(~F.col("delivered"))
    # Distinct commented keys: landed copies collapse here, no separate dedupe.
    commented = (
        t.buyer_comments.where(
            F.col("source_file").contains(snapshots.COMMENT_FILE_MARK) & F.col("comment").isNotNull()
        )
        .select(*SNAPSHOT_KEY).distinct()
        .withColumn("_commented", F.lit(True))
    )
    tagged = enrich.attach_buyer_raw(
        open_lines.join(commented, list(SNAPSHOT_KEY), "left"), t.supplier_owners
    )
    return tagged.groupBy("batch_date", "buyer").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.count_if(is_late()).alias("overdue_lines"),
        F.count_if(F.col("_commented").isNull()).alias("uncommented"),
    )


def _weekly_supplier_delivery(lines: DataFrame) -> DataFrame:
    due = is_due_last_week()
    return (
        lines.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id", "batch_date")
        .agg(F.count_if(due).alias("scheduled"), F.count_if(due & F.col("delivered")).alias("delivered"))
    )


def supplier_otd_rolling(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Rolling on-time delivery rate per supplier over ``weeks`` batches.

    Each supplier-week's counts are sent to the ``weeks`` batch dates whose
    window contains it (a bounded fan-out, no window over a supplier's whole
    history), then summed per target batch that exists in the exports."""
    t = Tables(spark, root)
    weekly = _weekly_supplier_delivery(snapshot(t.po_lines)).where(F.col("scheduled") > 0)
    batches = t.po_lines.select("batch_date").distinct()
    spread = weekly.select(
        "supplier_id", "scheduled", "delivered",
        F.explode(F.sequence(F.col("batch_date"), F.date_add("batch_date", 7 * (weeks - 1)),
                             F.expr("INTERVAL 7 DAYS"))).alias("batch_date"),
    ).join(batches, "batch_date", "left_semi")
    rolled = spread.groupBy("supplier_id", "batch_date").agg(
        F.sum("scheduled").cast("bigint").alias("scheduled_4w"),
        F.sum("delivered").cast("bigint").alias("delivered_4w"),
    )
    return rolled.where(F.col("scheduled_4w") > 0).select(
        "supplier_id", "batch_date", "scheduled_4w", "delivered_4w",
        safe_ratio("delivered_4w", "scheduled_4w").alias("otd_4w"),
    )


def top_late_suppliers(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Each week's ``top`` suppliers by late lines (ties: smaller supplier id)."""
    late = (
        _lines(spark, root).where(is_late() & F.col("supplier_id").isNotNull())
        .groupBy("batch_date", "supplier_id")
        .agg(F.count(F.lit(1)).alias("late"), F.min("supplier").alias("supplier"))
    )
    w = Window.partitionBy("batch_date").orderBy(F.col("late").desc(), F.col("supplier_id").asc())
    return (
        late.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("batch_date", "rank", "supplier_id", "supplier", "late")
    )


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history delivery, lateness and notification scorecard per supplier."""
    t = Tables(spark, root)
    lines = snapshot(t.po_lines).where(F.col("supplier_id").isNotNull())
    due = is_due_last_week()
    perf = lines.groupBy("supplier_id").agg(
        F.count_distinct("batch_date").alias("weeks"),
        F.count_if(due).alias("scheduled"),
        F.count_if(due & F.col("delivered")).alias("delivered"),
        F.count_if(is_late()).alias("late"),
    )
    positions = lines.select("batch_date", "po", "pos", "supplier_id").distinct()
    notes = t.quality_notes.select("batch_date", "po", "pos", "qn_no").distinct()
    notified = (
        notes.join(positions, ["batch_date", "po", "pos"])
        .groupBy("supplier_id")
        .agg(F.count_distinct("qn_no").alias("notifications"))
    )
    card = perf.join(notified, "supplier_id", "left").select(
        "supplier_id", "weeks", "scheduled", "delivered", "late",
        F.coalesce(F.col("notifications"), F.lit(0).cast("bigint")).alias("notifications"),
        safe_ratio("delivered", "scheduled").alias("otd"),
    )
    return dense_rank_desc(card, "otd", "otd_rank").select(
        "supplier_id", "weeks", "scheduled", "delivered", "late", "notifications", "otd", "otd_rank"
    )


def due_date_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose expected date moved between consecutive snapshots."""
    lines = _lines(spark, root).select(*SNAPSHOT_KEY, "due")
    w = Window.partitionBy(*LINE_KEY).orderBy("batch_date")
    with_prev = lines.select(
        *SNAPSHOT_KEY, "due",
        F.lag("batch_date").over(w).alias("previous_batch"),
        F.lag("due").over(w).alias("old_due"),
    )
    return with_prev.where(
        F.col("previous_batch").isNotNull() & F.col("old_due").isNotNull() & F.col("due").isNotNull()
        & (F.col("old_due") != F.col("due"))
    ).select(
        *SNAPSHOT_KEY, "previous_batch", "old_due", F.col("due").alias("new_due"),
        F.datediff(F.to_date("due"), F.to_date("old_due")).alias("shift_days"),
    )


def reschedule_rate_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Weekly reschedule rate per supplier: among the supplier's lines that
    were also lines in the previous snapshot with readable expected dates in
    both, the share whose expected date moved, and the mean shift in days of
    those that moved (positive = later)."""
    lines = _lines(spark, root)
    w = Window.partitionBy(*LINE_KEY).orderBy("batch_date")
    paired = lines.select(
        "batch_date", "supplier_id", "due", F.lag("due").over(w).alias("_old_due"),
    ).where(
        F.col("supplier_id").isNotNull() & F.col("due").isNotNull() & F.col("_old_due").isNotNull()
    )
    shift = F.datediff(F.to_date("due"), F.to_date("_old_due"))
    moved = F.col("due") != F.col("_old_due")
    agg = paired.groupBy("batch_date", "supplier_id").agg(
        F.count(F.lit(1)).alias("compared_lines"),
        F.count_if(moved).alias("rescheduled_lines"),
        F.avg(F.when(moved, shift)).alias("mean_shift_days"),
    )
    return agg.withColumn("reschedule_rate", safe_ratio("rescheduled_lines", "compared_lines"))


def line_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First and last appearance and first delivered week of every line."""
    lines = _lines(spark, root)
    agg = lines.groupBy(*LINE_KEY).agg(
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"),
        F.min(F.when(F.col("delivered"), F.col("batch_date"))).alias("first_delivered"),
        F.max_by(F.struct("supplier_id", "qty"), "batch_date").alias("_last"),
    )
    return agg.select(
        *LINE_KEY, "first_batch", "last_batch", "batches", "first_delivered",
        F.col("_last.supplier_id").alias("supplier_id"), F.col("_last.qty").alias("qty"),
    )


def receipt_delay_frame(po_lines: DataFrame) -> DataFrame:
    """Days between expected date and goods receipt for each received line,
    from its latest snapshot with a receipt."""
    received = snapshot(po_lines).where(F.col("date_grd").isNotNull())
    latest = received.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct("batch_date", "supplier_id", "date_grd", "due"), "batch_date").alias("_l")
    )
    out = latest.select(
        *LINE_KEY,
        F.col("_l.batch_date").alias("batch_date"),
        F.col("_l.supplier_id").alias("supplier_id"),
        receipt_date(F.col("_l.date_grd")).alias("receipt_date"),
        F.to_date(F.col("_l.due")).alias("expected_date"),
    )
    return out.withColumn("delay_days", F.datediff("receipt_date", "expected_date"))


def receipt_delay(spark: SparkSession, root: str) -> DataFrame:
    """Receipt delay in days for every received line."""
    return receipt_delay_frame(Tables(spark, root).po_lines)


def approx_receipt_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of receipt delay per supplier."""
    d = receipt_delay_frame(Tables(spark, root).po_lines).where(F.col("delay_days").isNotNull())
    q = F.percentile_approx("delay_days", [0.5, 0.9], accuracy)
    return d.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "supplier_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def rejection_rate_by_part(spark: SparkSession, root: str) -> DataFrame:
    """Notifications per received line for each part number, whole history."""
    t = Tables(spark, root)
    lines = snapshots.weekly_lines(t.po_lines).where(F.col("pn").isNotNull())
    received = (
        lines.where(F.col("date_grd").isNotNull())
        .groupBy("pn").agg(F.count_distinct(F.struct(*LINE_KEY)).alias("received"))
    )
    positions = lines.select("batch_date", "po", "pos", "pn").distinct()
    notified = (
        t.quality_notes.select("batch_date", "po", "pos", "qn_no").distinct()
        .join(positions, ["batch_date", "po", "pos"])
        .groupBy("pn").agg(F.count_distinct("qn_no").alias("notifications"))
    )
    joined = received.join(notified, "pn", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "pn",
        F.coalesce(F.col("received"), zero).alias("received"),
        F.coalesce(F.col("notifications"), zero).alias("notifications"),
    ).withColumn("rate", safe_ratio("notifications", "received"))


def approx_distinct_parts_per_supplier(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct part numbers per supplier (HyperLogLog++ sketches,
    merged map-side, so a supplier with a large share of rows costs one sketch)."""
    rows = Tables(spark, root).po_lines.where(F.col("supplier_id").isNotNull())
    return rows.groupBy("supplier_id").agg(
        F.approx_count_distinct("pn", rsd).cast("double").alias("parts")
    )


def notifications_by_supplier_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct notifications per supplier and month of first listing."""
    t = Tables(spark, root)
    first = t.quality_notes.groupBy("qn_no").agg(
        F.min_by(F.struct("batch_date", "po", "qty"), F.struct("batch_date", "source_row")).alias("_f")
    ).select("qn_no", F.col("_f.batch_date").alias("first_batch"), F.col("_f.po").alias("po"),
             F.col("_f.qty").alias("qty"))
    by_po = (
        t.po_lines.where(F.col("po").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy("po").agg(F.min("supplier_id").alias("supplier_id"))
    )
    return (
        first.join(by_po, "po", "left")
        .groupBy("supplier_id", F.trunc("first_batch", "month").alias("month"))
        .agg(F.count_distinct("qn_no").alias("notifications"), F.sum("qty").alias("claimed_qty"))
    )


def program_late_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of open lines already late per week and program."""
    t = Tables(spark, root)
    lines = enrich.attach_program_raw(snapshot(t.po_lines), t.pep_programs)
    agg = lines.groupBy("batch_date", "program").agg(
        F.count_if(~F.col("delivered")).alias("open_lines"),
        F.count_if(is_late()).alias("late_lines"),
    )
    return agg.withColumn("late_share", safe_ratio("late_lines", "open_lines"))


def area_late_forecast(history: DataFrame, window_weeks: int = 8) -> DataFrame:
    """Next week's late lines per area from a linear trend over the last
    ``window_weeks`` weeks of the area's history (least squares via the
    ``regr_*`` aggregates, evaluated on the JVM)."""
    per_week = history.groupBy("area", "batch_date").agg(F.sum("late").alias("late"))
    last = per_week.groupBy("area").agg(F.max("batch_date").alias("_last"))
    recent = per_week.join(last, "area").where(
        F.col("batch_date") > F.date_sub("_last", 7 * window_weeks)
    ).withColumn("_x", (F.datediff("batch_date", "_last") / 7).cast("double"))
    fit = recent.groupBy("area", "_last").agg(
        F.count(F.lit(1)).alias("weeks_used"),
        F.regr_slope(F.col("late").cast("double"), "_x").alias("slope"),
        F.regr_intercept(F.col("late").cast("double"), "_x").alias("intercept"),
        F.avg(F.col("late").cast("double")).alias("_mean"),
        F.max_by("late", "batch_date").alias("last_late"),
    )
    forecast = F.coalesce(F.col("intercept") + F.col("slope"), F.col("_mean"))
    return fit.select(
        "area",
        F.col("_last").alias("last_batch"),
        F.date_add("_last", 7).alias("forecast_batch"),
        "last_late",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_late"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("trend_per_week"),
        "weeks_used",
    )


def weekly_late_forecast(
    spark: SparkSession, root: str, start: dt.date | str = DEFAULT_START, end: dt.date | str = DEFAULT_END
) -> DataFrame:
    """Forecast next week's late lines per area from the KPI history."""
    return area_late_forecast(history_frame(spark, WeeklyInputs.load(spark, root), start, end))


def supplier_components_frame(edges: DataFrame) -> DataFrame:
    """Connected components of the supplier-part graph.

    Suppliers of a part are linked through the one with the smallest id, so a
    part with many suppliers gives as many links, not all pairs of them.
    """
    edges = stored(edges.select("supplier_id", "pn").distinct(), "supplier-parts")
    hubs = edges.groupBy("pn").agg(F.min("supplier_id").alias("hub"))
    links = edges.join(hubs, "pn").select("supplier_id", "hub").distinct().toDF("a", "b")
    labels = (
        edges.select("supplier_id").distinct()
        .join(connected_components(links).toDF("supplier_id", "label"), "supplier_id", "left")
        .withColumn("label", F.coalesce("label", "supplier_id")))
    sizes = (
        edges.join(labels, "supplier_id")
        .groupBy("label")
        .agg(F.count_distinct("supplier_id").alias("suppliers"), F.count_distinct("pn").alias("parts"))
    )
    return labels.join(sizes, "label").select(
        "supplier_id", F.col("label").alias("component"), "suppliers", "parts"
    )


def supplier_part_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of suppliers linked through shared part numbers."""
    edges = Tables(spark, root).po_lines.where(
        F.col("po").isNotNull() & F.col("supplier_id").isNotNull() & F.col("pn").isNotNull()
    )
    return supplier_components_frame(edges)


def part_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """What each supplier charges for a part, and what its quantity would have cost at the cheapest one.

    Every order line counts once, with its values in the last week that lists it."""
    latest = [F.col("batch_date").desc(), *snapshots.latest_first()]
    lines = snapshots.first_by(Tables(spark, root).po_lines.where("po is not null"), LINE_KEY, latest)
    offers = (
        lines.where("pn is not null and supplier_id is not null and net_price is not null and qty > 0")
        .groupBy("pn", "supplier_id")
        .agg(F.count("*").alias("order_lines"), F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("net_price")).alias("spend"))
        .withColumn("avg_price", F.col("spend") / F.col("qty")))
    best = offers.groupBy("pn").agg(F.min("avg_price").alias("best_price"), F.count("*").alias("suppliers")).where("suppliers > 1")
    return offers.join(best, "pn").select(
        "pn", "supplier_id", "order_lines", "qty", "spend", "avg_price", "best_price",
        (F.col("qty") * F.col("best_price")).alias("best_spend"))
