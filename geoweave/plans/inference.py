"""Predict a country from message text where the location does not resolve.

Messages whose location resolves (current versions, prepared dictionaries)
label their text with their country; a multinomial naive Bayes model over
hashed word counts is trained on them with Spark ML and applied to the
messages whose location resolves to nothing. Training and scoring are
distributed; the model is a fixed-size matrix of class-by-feature weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.attach import PAYLOAD, attach_match, expand_place
from geoweave.plans import inputs

NUM_FEATURES = 1 << 18


def text_features(num_features: int = NUM_FEATURES) -> Pipeline:
    """Lowercase word tokens of ``message`` hashed into a fixed-size count vector."""
    tokenizer = RegexTokenizer(inputCol="message", outputCol="_gw_words", pattern=r"[^\p{L}\p{N}_#@]+", toLowercase=True)
    return Pipeline(stages=[tokenizer, HashingTF(inputCol="_gw_words", outputCol="_gw_features", numFeatures=num_features)])


def fit_country_model(labelled: DataFrame, num_features: int = NUM_FEATURES):
    """Fit features, label index and naive Bayes on rows with ``message`` and ``user_country``.

    Returns ``(features, labels, model)``; the label index maps predictions back to names.
    """
    features = text_features(num_features).fit(labelled)
    labels = StringIndexer(inputCol="user_country", outputCol="_gw_label").fit(labelled)
    train = labels.transform(features.transform(labelled))
    nb = NaiveBayes(
        featuresCol="_gw_features", labelCol="_gw_label", predictionCol="_gw_prediction",
        probabilityCol="_gw_probability", rawPredictionCol="_gw_raw", modelType="multinomial",
    )
    return features, labels, nb.fit(train)


def predict_country(fitted, rows: DataFrame) -> DataFrame:
    """Add ``predicted_country`` and ``confidence`` to rows with a ``message`` column."""
    features, labels, model = fitted
    scored = model.transform(features.transform(rows))
    named = IndexToString(inputCol="_gw_prediction", outputCol="predicted_country", labels=labels.labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("_gw_probability"))).drop(
        "_gw_words", "_gw_features", "_gw_prediction", "_gw_probability", "_gw_raw"
    )


def labelled_and_unlabelled(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Current message versions split into resolved (with ``user_country``) and unresolved."""
    latest = inputs.latest_versions(inputs.messages(spark, folder))
    attached = attach_match(latest, inputs.prepared(spark, folder), "hierarchical")
    labelled = expand_place(attached.where(F.col(PAYLOAD).isNotNull())).where(
        F.col("user_country").isNotNull() & (F.col("user_country") != "")
    )
    unlabelled = attached.where(F.col(PAYLOAD).isNull()).drop(PAYLOAD)
    return labelled, unlabelled


def infer_country_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """For each unresolved current message, the country its text most likely comes from."""
    labelled, unlabelled = labelled_and_unlabelled(spark, folder)
    fitted = fit_country_model(labelled.select("message", "user_country"))
    scored = predict_country(fitted, unlabelled.select("message_id", "user_id", "message"))
    return scored.select("message_id", "user_id", "predicted_country", "confidence")
