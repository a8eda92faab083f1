"""Weekly procurement KPIs by KPI key ``(supplier, area, buyer, program)``.

Rows with a null supplier name or a null program belong to no KPI key and are
left out. A key with no qualifying rows is absent from a KPI table, not zero.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.functions.dates import due_timestamp, week_label
from procurelens.functions.flags import safe_ratio
from procurelens.operators.snapshots import is_due_last_week, is_late

KPI_KEY = ("supplier", "area", "buyer", "program")
MEASURES = ("scheduled", "delivered", "late", "rejections", "comment_valid", "total_lines")
STACKED_COLUMNS = ("batch_date",) + KPI_KEY + MEASURES


def keyed_rows(po_final: DataFrame) -> DataFrame:
    """po_final rows that belong to a KPI key, with the parsed expected date.

    A row may stand for several comment copies of a line (``copies``, of which
    ``valid_copies`` have a valid comment); otherwise it counts once."""
    if "copies" not in po_final.columns:
        po_final = po_final.withColumns({"copies": F.lit(1), "valid_copies": F.col("comment_valid").cast("int")})
    return po_final.where(
        F.col("supplier").isNotNull() & F.col("program").isNotNull()
    ).withColumn("due", due_timestamp("date_stat"))


def _copies(condition: Column | None = None) -> Column:
    """Number of rows that meet a condition, comment copies included."""
    copies = F.col("copies") if condition is None else F.when(condition, F.col("copies")).otherwise(F.lit(0))
    return F.sum(copies).cast("bigint")


def kpi_deliveries(po_final: DataFrame, closed: str = "both") -> DataFrame:
    """Lines due in the closing week (``scheduled``) and those flagged delivered."""
    return (
        keyed_rows(po_final)
        .where(is_due_last_week(closed=closed))
        .groupBy("batch_date", *KPI_KEY)
        .agg(_copies().alias("scheduled"), _copies(F.col("delivered")).alias("delivered"))
    )


def kpi_late_parts(po_final: DataFrame) -> DataFrame:
    """Undelivered lines whose expected time is before the batch date."""
    return (
        keyed_rows(po_final)
        .where(is_late())
        .groupBy("batch_date", *KPI_KEY)
        .agg(_copies().alias("late"))
    )


def kpi_comment_rate(po_final: DataFrame) -> DataFrame:
    """Rows with a valid comment and all rows, delivered or not."""
    return (
        keyed_rows(po_final)
        .groupBy("batch_date", *KPI_KEY)
        .agg(
            F.sum("valid_copies").cast("bigint").alias("comment_valid"),
            _copies().alias("total_lines"),
        )
    )


def kpi_rejections(qn_final: DataFrame) -> DataFrame:
    """Quality notifications attributed to each key (claimed quantity ignored)."""
    return (
        qn_final.where(F.col("supplier").isNotNull() & F.col("program").isNotNull())
        .groupBy("batch_date", *KPI_KEY)
        .agg(F.count(F.lit(1)).alias("rejections"))
    )


def _measure_row(**values: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.struct(*[(values.get(m, zero)).alias(m) for m in MEASURES])


def kpi_stacked(po_final: DataFrame, qn_final: DataFrame, closed: str = "both") -> DataFrame:
    """The four KPI tables stacked (not joined): one row per table a key appears
    in, carrying that table's measures and 0 in the other measures.

    Deliveries, late lines and comment compliance come from one aggregation of
    po_final with conditional counts, so the fact table is scanned and shuffled
    once; the per-key result is then unfolded into its stacked rows. A key gets
    a delivery row only when it has due lines and a late row only when it has
    late lines, exactly as the separate tables would.
    """
    rows = keyed_rows(po_final)
    due = is_due_last_week(closed=closed)
    fused = rows.groupBy("batch_date", *KPI_KEY).agg(
        _copies(due).alias("scheduled"),
        _copies(due & F.col("delivered")).alias("delivered"),
        _copies(is_late()).alias("late"),
        F.sum("valid_copies").cast("bigint").alias("comment_valid"),
        _copies().alias("total_lines"),
    )
    unfolded = fused.select(
        "batch_date",
        *KPI_KEY,
        F.inline(
            F.filter(
                F.array(
                    F.when(
                        F.col("scheduled") > 0,
                        _measure_row(scheduled=F.col("scheduled"), delivered=F.col("delivered")),
                    ),
                    F.when(F.col("late") > 0, _measure_row(late=F.col("late"))),
                    _measure_row(
                        comment_valid=F.col("comment_valid"), total_lines=F.col("total_lines")
                    ),
                ),
                lambda s: s.isNotNull(),
            )
        ),
    )
    rejections = kpi_rejections(qn_final).select(
        "batch_date", *KPI_KEY, F.inline(F.array(_measure_row(rejections=F.col("rejections"))))
    )
    return unfolded.unionByName(rejections).select(*STACKED_COLUMNS)


def unstack(stacked: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One of the stacked tables again, given its measures, of which the first is never 0."""
    return stacked.where(F.col(measures[0]) > 0).select("batch_date", *KPI_KEY, *measures)


def kpi_wide(stacked: DataFrame) -> DataFrame:
    """One row per week and key with the six measures side by side."""
    return stacked.groupBy("batch_date", *KPI_KEY).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    )


def tag_week(kpis: DataFrame) -> DataFrame:
    """Add the batch's week label as the first column."""
    return kpis.select(week_label("batch_date").alias("week"), *kpis.columns)


def kpi_by_level(wide: DataFrame, levels: Sequence[str] = ("supplier", "area", "buyer")) -> DataFrame:
    """Weekly totals at each level (grouping sets, one shuffle for all levels).
    ``name`` is the exact text of the level's column."""
    level_name = F.coalesce(
        *[F.when(F.grouping(lv) == 0, F.lit(lv)) for lv in levels]
    )
    name = F.coalesce(*[F.when(F.grouping(lv) == 0, F.col(lv)) for lv in levels])
    sets = [[F.col("batch_date"), F.col(lv)] for lv in levels]
    agg = wide.groupingSets(sets, "batch_date", *levels).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
        level_name.alias("level"),
        name.alias("name"),
    )
    return agg.select("level", "batch_date", "name", *MEASURES)


def area_totals(history: DataFrame, contains: str = "TOPOS") -> DataFrame:
    """Weekly sums by area for areas whose text contains ``contains``
    (case-sensitive), with on-time and valid-comment rates as ratios of sums."""
    sums = (
        history.where(F.col("area").contains(contains))
        .groupBy("batch_date", "week", "area")
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    )
    return sums.select(
        "batch_date", "week", "area", *MEASURES,
        safe_ratio("delivered", "scheduled").alias("otd"),
        safe_ratio("comment_valid", "total_lines").alias("comment_rate"),
    )
