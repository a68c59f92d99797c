"""The moderation-risk model ranks held-out labeled messages well."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.plans import risk
from ledgerlens.sources import Tables


def test_held_out_auc_and_coverage(spark, sf001):
    scores, scored = risk.moderation_risk_scores(Tables(spark, sf001).raw("messages"))
    labeled = scored.filter(F.col("label").isNotNull())
    held = labeled.filter(F.col("holdout"))
    assert held.count() >= labeled.count() / 5
    auc = BinaryClassificationEvaluator(rawPredictionCol="riesgo", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    assert auc >= 0.8
    assert scores.count() == Tables(spark, sf001).raw("messages").select("_id").distinct().count()
    assert scores.filter((F.col("riesgo") < 0) | (F.col("riesgo") > 1)).count() == 0
