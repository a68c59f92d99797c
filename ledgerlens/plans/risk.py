"""Moderation risk: a logistic regression learned from past moderation decisions.

Labels: 'moderado' = 1, 'activo' = 0; other messages are scored but not used for
training. Features never read ``estado``, ``moderacion``, the message text (it is
replaced when a message is moderated) or its original-text hash. A fixed share of
labeled messages, chosen by a hash of ``_id``, is held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import array_len, distinct_nonnull_count
from ledgerlens.plans.messages import unique_messages

HOLDOUT_BUCKETS = 4  # one bucket in four (25%) of labeled messages is held out

NUMERIC = ["n_denuncias", "n_denunciantes", "n_likes", "n_emojis", "n_motivos", "privado",
           "sender_reports", "sender_messages", "report_rate", "hora"]


def risk_features(messages: DataFrame) -> DataFrame:
    """One row per message: label (or null), hold-out flag and model features."""
    m = unique_messages(messages, "chat_id", "remitente_alias", "tipo_mensaje", "timestamp", "estado",
                        "contenido.tipo", "contenido.emojis", "interacciones")
    m = m.select(
        "_id", "chat_id", "remitente_alias",
        F.when(F.col("estado") == "moderado", 1.0).when(F.col("estado") == "activo", 0.0).alias("label"),
        (F.abs(F.xxhash64("_id")) % HOLDOUT_BUCKETS == 0).alias("holdout"),
        F.coalesce(F.col("tipo"), F.lit("desconocido")).alias("contenido_tipo"),
        array_len("interacciones.denuncias").cast("double").alias("n_denuncias"),
        distinct_nonnull_count(F.transform("interacciones.denuncias", lambda d: d["por_alias"])).cast("double").alias("n_denunciantes"),
        distinct_nonnull_count(F.transform("interacciones.denuncias", lambda d: d["motivo"])).cast("double").alias("n_motivos"),
        array_len("interacciones.likes_usuarios").cast("double").alias("n_likes"),
        array_len("emojis").cast("double").alias("n_emojis"),
        (F.lower("tipo_mensaje") == "privado").cast("double").alias("privado"),
        F.coalesce(F.hour("timestamp"), F.lit(0)).cast("double").alias("hora"))
    sender = m.groupBy("chat_id", "remitente_alias").agg(
        F.sum("n_denuncias").alias("sender_reports"), F.count("*").cast("double").alias("sender_messages"))
    m = m.join(sender, ["chat_id", "remitente_alias"], "left")
    m = m.withColumn("report_rate", F.col("sender_reports") / F.col("sender_messages"))
    return m.fillna(0.0, subset=NUMERIC)


def moderation_risk_scores(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores every message; returns (scores, features with scores for evaluation)."""
    feats = risk_features(messages).cache()
    train = feats.filter(F.col("label").isNotNull() & ~F.col("holdout"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="contenido_tipo", outputCol="tipo_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["tipo_idx"], outputCols=["tipo_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "tipo_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(feats).withColumn("riesgo", vector_to_array("probability")[1])
    return scored.select("_id", "chat_id", "riesgo"), scored
