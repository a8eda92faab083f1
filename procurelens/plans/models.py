"""Learned models over the weekly snapshots, trained and scored with Spark ML.

* ``late_risk_model``: risk that an open line due within four weeks will be
  late, learned from earlier weeks' outcomes.
* ``receipt_delay_regression``: expected days between a line's expected date
  and its goods receipt, from the supplier's receipt history.
* ``comment_intent_classifier``: nearest comment category for free-text
  comments that follow no rule, learned from notes that buyers restated.

Features are built with DataFrame joins and windows (no driver loops), and the
estimators are Spark ML's distributed implementations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.operators import comments, snapshots
from procurelens.operators.snapshots import LINE_KEY, SNAPSHOT_KEY
from procurelens.plans.analytics import receipt_delay_frame, snapshot
from procurelens.plans.audits import classified_comments
from procurelens.session import stored
from procurelens.sources.tables import Tables

TRAIN_UNTIL = dt.date(2026, 4, 6)
SCORE_FROM = dt.date(2026, 4, 13)
SCORE_UNTIL = dt.date(2026, 5, 25)
HORIZON_DAYS = 28


def next_batch_map(batches: DataFrame) -> DataFrame:
    """Map every Monday to the first existing batch on or after it, so "the
    first batch after a date" is an equi-join (one row per Monday between
    consecutive batches, bounded by the calendar)."""
    w = Window.orderBy("batch_date")
    b = batches.select("batch_date").distinct()
    with_prev = b.withColumn("_prev", F.lag("batch_date").over(w))
    return with_prev.select(
        F.explode(
            F.sequence(
                F.coalesce(F.date_add("_prev", 7), F.col("batch_date")),
                F.col("batch_date"),
                F.expr("INTERVAL 7 DAYS"),
            )
        ).alias("monday"),
        F.col("batch_date").alias("next_batch"),
    )


def risk_features(lines: DataFrame) -> DataFrame:
    """Per weekly line: features known at its batch date.

    * ``days_to_due``: days from the batch to the expected date;
    * ``supplier_overdue_share``: the supplier's overdue share of open lines
      in the same snapshot;
    * ``weeks_seen``: snapshots the line has appeared in so far;
    * ``reschedules``: expected-date changes seen so far;
    * ``received_share``: received / scheduled quantity;
    * ``order_age``: days since the order was created.
    """
    open_lines = lines.where(~F.col("delivered"))
    supplier = open_lines.groupBy("batch_date", "supplier_id").agg(
        F.avg(snapshots.is_late().cast("double")).alias("supplier_overdue_share"),
        F.count(F.lit(1)).cast("double").alias("supplier_open_lines"),
    )
    w = Window.partitionBy(*LINE_KEY).orderBy("batch_date")
    # Lines without a complete key cannot be followed over the weeks.
    history = lines.dropna(subset=list(LINE_KEY)).select(
        "*",
        F.row_number().over(w).cast("double").alias("weeks_seen"),
        F.coalesce(
            (F.lag("due").over(w) != F.col("due")).cast("int"), F.lit(0)
        ).alias("_moved"),
    ).withColumn(
        "reschedules",
        F.sum("_moved").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double"),
    ).drop("_moved")
    return (
        history.join(supplier, ["batch_date", "supplier_id"], "left")
        .select(
            *SNAPSHOT_KEY, "supplier_id", "due", "delivered",
            F.datediff(F.to_date("due"), F.col("batch_date")).cast("double").alias("days_to_due"),
            F.coalesce(F.col("supplier_overdue_share"), F.lit(0.0)).alias("supplier_overdue_share"),
            F.coalesce(F.col("supplier_open_lines"), F.lit(0.0)).alias("supplier_open_lines"),
            "weeks_seen", "reschedules",
            F.coalesce(F.try_divide(F.col("qty_del"), F.col("qty")), F.lit(0.0)).alias("received_share"),
            F.coalesce(F.datediff(F.col("batch_date"), F.to_date("date_doc")), F.lit(0)).cast("double")
            .alias("order_age"),
        )
    )


# Features that carry over from the training weeks to later weeks: the
# supplier's known late rate, time to the due date, and the line's and
# order's age. Per-snapshot supplier shares overfit the training weeks.
RISK_FEATURES = ["supplier_late_rate", "days_to_due", "weeks_seen", "order_age"]


def _labelled_candidates(lines: DataFrame, feats: DataFrame) -> DataFrame:
    b_ts = F.col("batch_date").cast("timestamp_ntz")
    cands = feats.where(
        ~F.col("delivered") & (F.col("due") >= b_ts)
        & (F.col("due") < F.date_add("batch_date", HORIZON_DAYS).cast("timestamp_ntz"))
    )
    # The first batch strictly after the due time starts on the next Monday.
    after = cands.withColumn("monday", F.next_day(F.to_date("due"), "Mon"))
    mapped = after.join(F.broadcast(next_batch_map(lines)), "monday", "left")
    outcome = lines.select(
        F.col("batch_date").alias("next_batch"), *LINE_KEY, F.col("delivered").alias("_next_delivered")
    )
    # One row per line and week: few bytes on disk, but far too many rows to send to every node.
    labelled = mapped.join(outcome.hint("merge"), ["next_batch", *LINE_KEY], "left")
    return labelled.withColumn(
        "label", F.coalesce(~F.col("_next_delivered"), F.lit(False)).cast("double")
    )


def supplier_history(cands: DataFrame, prior: float = 10.0) -> DataFrame:
    """Per supplier and batch week: the supplier's late rate among candidates
    whose outcome was already known at that week (smoothed towards the overall
    rate with ``prior`` pseudo-counts).

    Known outcomes and requests are merged in one stream per supplier ordered
    by week, so the as-of lookup is a running sum over a window partitioned by
    supplier (one row per supplier and week, not per line)."""
    known = (
        cands.where(F.col("next_batch").isNotNull())
        .groupBy("supplier_id", F.col("next_batch").alias("week"))
        .agg(F.sum("label").alias("_late"), F.count(F.lit(1)).cast("double").alias("_n"))
        .withColumn("_request", F.lit(1))
    )
    requests = cands.select("supplier_id", F.col("batch_date").alias("week")).distinct().select(
        "supplier_id", "week", F.lit(0.0).alias("_late"), F.lit(0.0).alias("_n"), F.lit(2).alias("_request")
    )
    w = Window.partitionBy("supplier_id").orderBy("week", "_request").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = known.unionByName(requests).select(
        "supplier_id", "week", "_request",
        F.sum("_late").over(w).alias("_cum_late"), F.sum("_n").over(w).alias("_cum_n"),
    )
    overall = 0.5
    return running.where(F.col("_request") == 2).select(
        "supplier_id", F.col("week").alias("batch_date"),
        ((F.col("_cum_late") + F.lit(prior * overall)) / (F.col("_cum_n") + F.lit(prior))).alias(
            "supplier_late_rate"
        ),
        F.col("_cum_n").alias("supplier_known_outcomes"),
    )


def late_risk_candidates(po_lines: DataFrame) -> DataFrame:
    """Open lines due within the horizon of their batch, with features and the
    late label (present and undelivered in the first batch after the due time)."""
    lines = stored(snapshot(po_lines).select(
        *SNAPSHOT_KEY, "supplier_id", "date_doc", "qty", "qty_del", "delivered", "due"), "risk-lines")
    cands = stored(_labelled_candidates(lines, risk_features(lines)), "risk-candidates")
    return cands.join(supplier_history(cands), ["supplier_id", "batch_date"], "left").fillna(
        {"supplier_late_rate": 0.5, "supplier_known_outcomes": 0.0}
    )


def late_risk_scores(
    po_lines: DataFrame,
    train_until: dt.date = TRAIN_UNTIL,
    score_from: dt.date = SCORE_FROM,
    score_until: dt.date = SCORE_UNTIL,
) -> DataFrame:
    """Train on candidates of batches up to ``train_until`` and score those of
    ``score_from`` .. ``score_until``. Output keeps the label for evaluation."""
    cands = stored(late_risk_candidates(po_lines), "risk-features")
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features")
    model = Pipeline(stages=[
        assembler,
        StandardScaler(inputCol="features", outputCol="scaled"),
        LogisticRegression(labelCol="label", featuresCol="scaled", maxIter=100, regParam=0.1),
    ]).fit(cands.where(F.col("batch_date") <= F.lit(train_until)))
    scored = model.transform(
        cands.where(F.col("batch_date").between(F.lit(score_from), F.lit(score_until)))
    )
    return scored.select(
        *SNAPSHOT_KEY, vector_to_array("probability")[1].alias("p_late"), "label"
    )


def late_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Risk scores of open lines due within four weeks."""
    return late_risk_scores(Tables(spark, root).po_lines).drop("label")


# The overall median counts as much as this many received lines of a supplier.
OVERALL_WEIGHT = 5


def received_examples(po_lines: DataFrame) -> DataFrame:
    """Received lines with a known delay (``label``, in days). Placeholder dates
    among them hardly move a median."""
    return receipt_delay_frame(po_lines).where(F.col("delay_days").isNotNull()).withColumn(
        "label", F.col("delay_days").cast("double"))


class DelayModel:
    """Median receipt delay per supplier, drawn towards the overall median the
    fewer receipts a supplier has. The medians are ``percentile_approx``
    sketches merged map-side, so fitting is one aggregation however large
    a supplier's history is. On held-out received lines this beats both a
    constant median and a gradient-boosted regression over order features,
    which carry little signal about the delay."""

    def __init__(self, suppliers: DataFrame, overall: float | None):
        self.suppliers = suppliers
        self.overall = overall

    @classmethod
    def fit(cls, examples: DataFrame, accuracy: int = 10_000) -> "DelayModel":
        suppliers = examples.groupBy("supplier_id").agg(
            F.percentile_approx("label", 0.5, accuracy).cast("double").alias("_median"),
            F.count(F.lit(1)).alias("_receipts"),
        )
        # One number for the whole history.
        overall = examples.agg(F.percentile_approx("label", 0.5, accuracy)).first()[0]
        return cls(suppliers, float(overall) if overall is not None else None)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` (days) to rows with ``supplier_id``."""
        joined = rows.join(self.suppliers, "supplier_id", "left")
        receipts = F.coalesce("_receipts", F.lit(0))
        overall = F.lit(self.overall).cast("double")
        return joined.withColumn(
            "prediction",
            (receipts * F.coalesce("_median", F.lit(0.0)) + OVERALL_WEIGHT * overall) / (receipts + OVERALL_WEIGHT),
        ).drop("_median", "_receipts")


def receipt_delay_predictions(po_lines: DataFrame) -> DataFrame:
    """Predicted receipt delay for every open line with a readable expected
    date in the latest batch."""
    lines = snapshot(po_lines)
    model = DelayModel.fit(received_examples(po_lines))
    last = lines.agg(F.max("batch_date").alias("batch_date"))
    open_lines = (
        lines.join(last, "batch_date", "left_semi")
        .where(~F.col("delivered") & F.col("due").isNotNull())
        .withColumn("expected_date", F.to_date("due"))
    )
    scored = model.predict(open_lines)
    return scored.select(
        "batch_date", *LINE_KEY, "supplier_id", "expected_date",
        F.col("prediction").alias("predicted_delay_days"),
        F.date_add("expected_date", F.round("prediction").cast("int")).alias("predicted_receipt_date"),
    )


def receipt_delay_regression(spark: SparkSession, root: str) -> DataFrame:
    """Predicted days until receipt after the expected date, for open lines."""
    return receipt_delay_predictions(Tables(spark, root).po_lines)


# Text of a comment after its leading ``(dd/mm/yyyy)`` date, if any.
DATE_PREFIX = r"^\s*\(?[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}\)?\s*"


def comment_text(col: str = "comment") -> Column:
    """Lower-cased comment text without its leading date."""
    return F.lower(F.regexp_replace(F.col(col), DATE_PREFIX, ""))


def intent_pipeline() -> Pipeline:
    """Character trigrams of the comment text -> TF-IDF -> multinomial
    logistic regression, so near-miss keywords (ONGOING, SHIPPING,
    BP-LOGISTICS) land next to their rule."""
    return Pipeline(stages=[
        StringIndexer(inputCol="rule", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="chars", pattern="", gaps=True, toLowercase=False),
        NGram(n=3, inputCol="chars", outputCol="grams"),
        HashingTF(inputCol="grams", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
    ])


def intent_examples(buyer_comments: DataFrame, restated_comments: DataFrame) -> DataFrame:
    """``(text, rule)``: free-text notes with the category of their restated form, and comments that follow a rule."""
    restated = comments.classify(restated_comments, "restated").select(comment_text().alias("text"), "rule")
    ruled = classified_comments(buyer_comments).select(comment_text().alias("text"), "rule")
    return restated.union(ruled).where("text is not null and rule is not null").distinct()


def comment_intents(buyer_comments: DataFrame, restated_comments: DataFrame) -> DataFrame:
    """Nearest comment category of every distinct unruled free-text comment."""
    free = classified_comments(buyer_comments.where(F.col("comment").isNotNull())).where(
        F.col("rule").isNull()).withColumn("text", comment_text())
    model = intent_pipeline().fit(intent_examples(buyer_comments, restated_comments))
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(free.withColumn("rule", F.lit(labels[0])))
    return scored.select(
        "source_file", "source_row", "batch_date", "comment",
        F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def comment_intent_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Nearest comment category for comments that follow no rule, learned from notes that buyers restated."""
    tables = Tables(spark, root)
    return comment_intents(tables.buyer_comments, tables.read("restated_comments"))
