"""Model-based reports: held-out quality checks."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from procurelens.operators import comments
from procurelens.plans import models


def test_late_risk_auc_on_later_weeks(spark, medium_dir):
    scored = models.late_risk_scores(spark.read.parquet(medium_dir + "/po_lines.parquet")).cache()
    n = scored.count()
    assert n > 0
    assert scored.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(scored)
    if n >= 1000:
        assert auc >= 0.60
    keys = scored.select("batch_date", "po", "pos", "ev").distinct().count()
    assert keys == n


def test_late_risk_labels_follow_next_snapshot(spark):
    # made-up lines: one late in the next batch, one delivered there, one gone
    import datetime as dt

    rows = []
    b1, b2 = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    base = dict(pep=None, supplier="S", date_doc=None, date_grd=None, final_delivery=None, qty=5.0,
                qty_del=0.0, source_file="f", loaded_at=dt.datetime(2026, 1, 6), pn="p")
    for po, at2 in ((1, "open"), (2, "delivered"), (3, None)):
        rows.append(dict(base, po=po, pos=10, ev=1, supplier_id=7, date_stat="2026-01-08", batch_date=b1,
                         source_row=po))
        if at2:
            rows.append(dict(base, po=po, pos=10, ev=1, supplier_id=7, date_stat="2026-01-08", batch_date=b2,
                             source_row=10 + po, final_delivery="X" if at2 == "delivered" else None))
    schema = ("po bigint, pos int, ev int, pep string, supplier_id bigint, supplier string, "
              "date_doc timestamp_ntz, date_stat string, qty double, qty_del double, date_grd string, "
              "final_delivery string, batch_date date, source_file string, source_row bigint, "
              "loaded_at timestamp_ntz, pn string")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    labels = {r["po"]: r["label"] for r in models.late_risk_candidates(df).where(F.col("batch_date") == b1).collect()}
    assert labels == {1: 1.0, 2: 0.0, 3: 0.0}


def test_intent_classifier_on_held_out_free_text(spark, medium_dir):
    """Held-out notes follow no rule; their category is that of the buyer's restated comment."""
    restated = spark.read.parquet(medium_dir + "/restated_comments.parquet")
    held_out = F.pmod(F.xxhash64("comment"), F.lit(5)) == 0
    model = models.intent_pipeline().fit(
        models.intent_examples(spark.read.parquet(medium_dir + "/buyer_comments.parquet"), restated.where(~held_out)))
    labels = model.stages[0].labelsArray[0]
    notes = comments.classify(restated.where(held_out), "restated").where(F.col("rule").isin(labels)).withColumn(
        "text", models.comment_text())
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    assert notes.count() > 100
    assert model.transform(notes).select(right).first()[0] >= 0.7


def test_intent_classifier_labels_only_unruled(spark, small_dir):
    out = models.comment_intent_classifier(spark, small_dir)
    assert out.count() > 0
    from procurelens.functions.rules import DEFAULT_RULES

    names = {r.name for r in DEFAULT_RULES}
    assert {r[0] for r in out.select("category").distinct().collect()} <= names


def test_receipt_delay_regression_scores_open_lines(spark, small_dir):
    out = models.receipt_delay_regression(spark, small_dir).cache()
    assert out.count() > 0
    assert out.where(F.col("predicted_delay_days").isNull()).count() == 0
    assert out.select("batch_date").distinct().count() == 1


def test_delay_model_beats_constant_median_on_held_out_lines(spark, medium_dir):
    ex = models.received_examples(spark.read.parquet(medium_dir + "/po_lines.parquet")).cache()
    fold = F.pmod(F.xxhash64("po", "pos", "ev"), F.lit(5))
    train, test = ex.where(fold != 0), ex.where(fold == 0)
    model = models.DelayModel.fit(train)
    mae = model.predict(test).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    median = train.approxQuantile("label", [0.5], 0.0)[0]
    baseline = test.agg(F.avg(F.abs(F.lit(median) - F.col("label")))).first()[0]
    assert test.count() > 100
    assert mae <= baseline
