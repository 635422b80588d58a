"""Language identification learned from the catalog's own labelled objects.

A multinomial naive Bayes model over hashed token counts (Spark MLlib):
training aggregates per-label term counts with a tree aggregation, and
prediction is a per-row vector product, so both scale with the catalog.
Rows whose uid ends in '0' or '1' are held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindex.functions.text import raw_tokens
from spindex.sources.tables import Tables

LANGUAGES = ["it", "en", "de"]
MIN_WORDS = 20
HASH_FEATURES = 1 << 18


def _labelled(content: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", "title", "description", "body_text")
    rows = content.select("uid", "language", raw_tokens(text).alias("words"))
    label = F.array_position(F.array(*[F.lit(x) for x in LANGUAGES]), F.col("language")) - 1
    return (rows.where(F.size("words") >= MIN_WORDS)
            .withColumn("label", F.when(label >= 0, label.cast("double")))
            .withColumn("held_out", F.col("uid").rlike("[01]$")))


def fit_language_model(content: DataFrame):
    """(hashing transformer, fitted model) trained on labelled, non-held-out rows."""
    rows = _labelled(content)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES)
    train = tf.transform(rows.where(F.col("label").isNotNull() & ~F.col("held_out")))
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    return tf, model


def predict_languages(content: DataFrame) -> DataFrame:
    """(uid, predicted, confidence, language, held_out) for rows with enough words."""
    tf, model = fit_language_model(content)
    scored = model.transform(tf.transform(_labelled(content)))
    names = F.array(*[F.lit(x) for x in LANGUAGES])
    return scored.select(
        "uid",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "language", "held_out")


def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language and confidence for every object with at least 20 words."""
    return predict_languages(Tables(spark, base_dir).content_objects).select("uid", "predicted", "confidence")


def held_out_accuracy(spark: SparkSession, base_dir: str) -> float:
    pred = predict_languages(Tables(spark, base_dir).content_objects)
    row = (pred.where(F.col("held_out") & F.col("language").isin(*LANGUAGES))
           .agg(F.avg((F.col("predicted") == F.col("language")).cast("double")).alias("acc")).first())
    return float(row["acc"] or 0.0)
