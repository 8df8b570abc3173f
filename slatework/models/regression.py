"""Least-squares fit of app rating on price, languages and description length.

The training pairs are first collapsed to weighted distinct rows, then Spark
ML's normal-equation solver aggregates the 4 x 4 Gram matrix and the
right-hand side in one distributed pass; only that fixed-size summary is
solved on the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.sources.tables import Tables

RATING_FEATURES = ["price", "lang_num", "desc_chars"]


def rating_training_rows(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """(app, description) pairs with a rating, price, language count and text.

    Repeated listings and repeated description rows each count; the text is
    reduced to its character count before the join.
    """
    rated = (apps.where(F.col("user_rating").isNotNull() & F.col("price").isNotNull()
                        & F.col("lang_num").isNotNull())
             .select("id", F.col("user_rating").cast("double"),
                     F.col("price").cast("double"), F.col("lang_num").cast("double")))
    lengths = (descriptions.where(F.col("app_desc").isNotNull())
               .select("id", F.length("app_desc").cast("double").alias("desc_chars")))
    return rated.join(lengths, on="id", how="inner")


def weighted_training_rows(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The training pairs collapsed to distinct feature rows with a weight.

    Listings are counted per (id, rating, price, languages) and descriptions
    per (id, length) before the join, so repeated listings and repeated
    description rows are shuffled once; the weight (product of the two
    counts) makes the weighted fit identical to the fit over all pairs.
    """
    rated = (apps.where(F.col("user_rating").isNotNull() & F.col("price").isNotNull()
                        & F.col("lang_num").isNotNull())
             .groupBy("id", F.col("user_rating").cast("double").alias("user_rating"),
                      F.col("price").cast("double").alias("price"),
                      F.col("lang_num").cast("double").alias("lang_num"))
             .agg(F.count(F.lit(1)).alias("_listings")))
    lengths = (descriptions.where(F.col("app_desc").isNotNull())
               .groupBy("id", F.length("app_desc").cast("double").alias("desc_chars"))
               .agg(F.count(F.lit(1)).alias("_texts")))
    return (rated.join(lengths, on="id", how="inner")
            .withColumn("weight", (F.col("_listings") * F.col("_texts")).cast("double")))


def rating_regression(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Ordinary least squares coefficients: one row per term, with n_rows."""
    rows = weighted_training_rows(apps, descriptions).cache()
    assembled = VectorAssembler(inputCols=RATING_FEATURES,
                                outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="user_rating",
                             weightCol="weight", solver="normal", regParam=0.0,
                             elasticNetParam=0.0, standardization=False,
                             fitIntercept=True).fit(assembled)
    n = int(rows.agg(F.sum("weight")).collect()[0][0] or 0)
    terms = [("intercept", float(model.intercept), n)] + [
        (name, float(c), n) for name, c in zip(RATING_FEATURES, model.coefficients)]
    return apps.sparkSession.createDataFrame(
        terms, "term string, coefficient double, n_rows bigint")


def run_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rating_regression(t.apps(), t.descriptions())
