"""Predict an app's primary genre from its name and description text.

Each (listing, description) pair is one document: the app name followed by
the description (or the name alone when the app has no description).  Words
are Unicode letter/digit runs, hashed into a fixed-width term-frequency
vector, and a multinomial naive Bayes model is fitted in a single
aggregation pass.  A deterministic hash of the app id holds out a share of
the apps, so the reported predictions carry an honest accuracy estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.models.split import holdout_flag
from slatework.sources.tables import Tables

WORD_SEPARATORS = r"[^\p{L}\p{N}]+"


def genre_documents(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    texts = descriptions.select("id", "app_desc")
    docs = apps.select("id", "track_name", "prime_genre").join(texts, on="id", how="left")
    return docs.select(
        "id", "track_name", "prime_genre",
        F.concat_ws(" ", F.coalesce("track_name", F.lit("")),
                    F.coalesce("app_desc", F.lit(""))).alias("text"),
        holdout_flag("id").alias("is_holdout"))


def genre_classifier(apps: DataFrame, descriptions: DataFrame,
                     num_features: int = 1 << 18, smoothing: float = 1.0) -> DataFrame:
    """Predicted genre and confidence for every (listing, description) pair."""
    # Tokenising long texts is the costly part; the documents are kept for
    # the fit passes and the final scoring.
    docs = genre_documents(apps, descriptions).persist()
    labelled = docs.where(F.col("prime_genre").isNotNull())
    train = labelled.where(~F.col("is_holdout"))
    indexer = StringIndexer(inputCol="prime_genre", outputCol="label",
                            handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="text", outputCol="words",
                            pattern=WORD_SEPARATORS, minTokenLength=2)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label",
                    modelType="multinomial", smoothing=smoothing)
    model = Pipeline(stages=[indexer, tokens, tf, nb]).fit(train)
    labels = model.stages[0].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted_genre",
                           labels=labels)
    scored = decode.transform(model.transform(docs))
    return scored.select(
        "id", "track_name", "prime_genre", "predicted_genre",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "is_holdout")


def run_genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return genre_classifier(t.apps(), t.descriptions())
