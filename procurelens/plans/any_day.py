"""The weekly KPIs as they stand on any day of a week.

Orders leave their grace period, comments expire and lines become late from day
to day, while the export they are read from stays that of the week's Monday.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.flags import in_grace_period
from procurelens.functions.rules import DEFAULT_RULES, CommentRule
from procurelens.operators import comments, enrich, kpis, snapshots
from procurelens.operators.snapshots import SNAPSHOT_KEY
from procurelens.plans import weekly, weekly_sql

DEFAULT_WEEKDAY = 3  # days after Monday


def expired_by_weekday(buyer_comments: DataFrame, rules: Sequence[CommentRule] = DEFAULT_RULES) -> DataFrame:
    """Per order line of a batch: its ``comments``, and in ``expired`` how many of them have expired by each day, Monday first."""
    written = buyer_comments.where(F.col("source_file").contains(comments.COMMENT_FILE_MARK))
    dated = comments.classify(written, rules=rules).select(
        *SNAPSHOT_KEY, "source_file", "source_row", "loaded_at", F.datediff("expires", "batch_date").alias("days"))
    return snapshots.landed_once(dated).groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("comments"), F.array(*[F.count_if(F.col("days") <= day) for day in range(7)]).alias("expired"))


def kpis_as_of(inputs: weekly.WeeklyInputs, days: DataFrame, rules: Sequence[CommentRule] = DEFAULT_RULES) -> DataFrame:
    """The stacked KPIs on each date of ``days(as_of)``, from the batch of the Monday on or before it.

    Lines and comments are read, joined and shuffled once for a week, however
    many of its days are asked for. A date without a batch has no rows.
    """
    asked = days.where("as_of is not null").select("as_of").distinct()
    asked = asked.withColumn("batch_date", F.date_sub("as_of", F.weekday("as_of")))
    lines = weekly.lines_with_flags(inputs).join(expired_by_weekday(inputs.buyer_comments, rules), list(SNAPSHOT_KEY), "left")
    owned = enrich.attach_owner(enrich.attach_program(lines, inputs.pep_programs), inputs.supplier_owners)
    copies = F.greatest(F.coalesce("comments", F.lit(0)), F.lit(1))
    expired = F.coalesce(F.get("expired", F.weekday("as_of")), F.lit(0))
    rows = owned.join(asked, "batch_date").withColumns(
        {"copies": copies, "valid_copies": F.when(in_grace_period("date_doc", "as_of"), copies).otherwise(expired)})
    notifications = weekly.qn_final_frame(inputs).join(asked, "batch_date")
    # The KPIs judge everything by the batch date, so the asked date takes its place until they are counted.
    stacked = kpis.kpi_stacked(*[df.withColumn("batch_date", F.col("as_of")) for df in (rows, notifications)])
    monday = F.date_sub("batch_date", F.weekday("batch_date")).alias("batch_date")
    return stacked.select(F.col("batch_date").alias("as_of"), monday, *kpis.KPI_KEY, *kpis.MEASURES)


def kpi_as_of_any_day(spark: SparkSession, root: str, as_of: Iterable[dt.date] | None = None) -> DataFrame:
    """All KPIs on the given dates, by default on the Thursday of every week with an export."""
    if as_of is None:
        inputs = weekly.WeeklyInputs.load(spark, root)
        days = inputs.po_lines.select("batch_date").distinct().select(F.date_add("batch_date", DEFAULT_WEEKDAY).alias("as_of"))
    else:
        dates = sorted(set(as_of))
        inputs = weekly.WeeklyInputs.load(spark, root, {day - dt.timedelta(day.weekday()) for day in dates})
        days = spark.createDataFrame([(day,) for day in dates], "as_of date")
    return kpis_as_of(inputs, days)


def _on_thursday(sql: str) -> str:
    """Weekly reference SQL whose limits for grace, expiry and lateness lie three days later."""
    for monday, thursday in (
        ("batch_date - INTERVAL 30 DAY", "batch_date - INTERVAL 27 DAY"),
        ("validity_days <= batch_date", "validity_days <= batch_date + 3"),
        ("due < CAST(batch_date AS TIMESTAMP)", "due < CAST(batch_date + 3 AS TIMESTAMP)"),
    ):
        assert monday in sql
        sql = sql.replace(monday, thursday)
    return sql


KPI_AS_OF_ANY_DAY_SQL = _on_thursday(weekly_sql.BASE_QN + "," + weekly_sql.STACKED_CTE) + """
SELECT batch_date + 3 AS as_of, * FROM stacked"""
