"""Predict a property sale's price from its parcel, use, values, size and date.

Training uses the de-duplicated sales with a positive price (zero-price
transfers are not market sales), held out by a hash of the sale id.  What a
parcel fetched before is a feature of its later sales.  Missing
numeric details (about half the rows lack owner and building data) are
imputed with medians and flagged, land use is one-hot encoded, and the
better of a ridge regression and a gradient-boosted tree ensemble on a
validation split is kept.  Every sale gets a
prediction; the hold-out root-mean-square error is reported alongside the
error of always predicting the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.models.split import holdout_flag
from slatework.plans.property import deduplicate
from slatework.sources.tables import Tables

NUMERIC = ["acreage", "land_value", "building_value", "total_value", "year_built",
           "bedrooms", "full_bath", "half_bath"]


def with_earlier_price(sales: DataFrame) -> DataFrame:
    """Add ``earlier_price``, the mean price of the parcel's sales on earlier days.

    It is NULL for a parcel's first day and without a parcel.  Sales are summed by
    parcel and day first, so a parcel with very many sales has one row per day.
    """
    day = F.to_date("sale_ts")
    priced = F.when(F.col("sale_price") > 0, F.col("sale_price"))
    days = (sales.where(F.col("parcel_id").isNotNull()).groupBy("parcel_id", day.alias("sale_day"))
            .agg(F.sum(priced).alias("total"), F.count(priced).alias("n")))
    earlier = W.partitionBy("parcel_id").orderBy("sale_day").rowsBetween(W.unboundedPreceding, -1)
    history = days.select("parcel_id", "sale_day", F.try_divide(
        F.sum("total").over(earlier), F.sum("n").over(earlier)).alias("earlier_price"))
    return (sales.withColumn("sale_day", day).join(history, ["parcel_id", "sale_day"], "left")
            .select(*sales.columns, "earlier_price"))


def price_features(sales: DataFrame) -> DataFrame:
    base = with_earlier_price(deduplicate(sales))
    cols = {c: F.col(c).cast("double") for c in NUMERIC}
    flags = {f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC}
    return (base.withColumns(cols).withColumns(flags)
            .withColumn("earlier_price_missing", F.col("earlier_price").isNull().cast("double"))
            .withColumn("earlier_price", F.coalesce("earlier_price", F.lit(0.0)))
            .withColumn("sale_year", F.year("sale_ts").cast("double"))
            .withColumn("sale_month", F.month("sale_ts").cast("double"))
            .withColumn("land_use_key", F.coalesce("land_use", F.lit("(none)")))
            .withColumn("is_holdout", holdout_flag("unique_id")))


def _candidates(max_iter: int, max_depth: int):
    """Models compared on the validation split: a ridge line and a tree ensemble."""
    return {
        "ridge": LinearRegression(featuresCol="features", labelCol="sale_price",
                                  regParam=1.0, elasticNetParam=0.0, standardization=True),
        "boosted_trees": GBTRegressor(featuresCol="features", labelCol="sale_price",
                                      maxIter=max_iter, maxDepth=max_depth, stepSize=0.05,
                                      subsamplingRate=0.8, seed=7),
    }


def price_model(sales: DataFrame, max_iter: int = 20, max_depth: int = 3) -> DataFrame:
    """Predicted price for every (de-duplicated) sale, with hold-out errors.

    The candidates are fitted on the training sales and compared on a
    validation share of them (another hash of the sale id); the one with the
    lower validation error is scored on the hold-out sales and used for all
    predictions.
    """
    data = price_features(sales).cache()
    market = F.col("sale_price") > 0
    train_all = data.where(~F.col("is_holdout") & market)
    in_validation = holdout_flag(F.concat(F.lit("validation:"), F.col("unique_id")))
    fit_rows, validation = train_all.where(~in_validation), train_all.where(in_validation)
    imputed = [f"{c}_imputed" for c in NUMERIC]
    prepare = [
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="land_use_key", outputCol="land_use_index",
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["land_use_index"], outputCols=["land_use_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + [f"{c}_missing" for c in NUMERIC]
                        + ["earlier_price", "earlier_price_missing", "sale_year", "sale_month",
                           "land_use_vec"],
                        outputCol="features")]
    rmse = RegressionEvaluator(labelCol="sale_price", predictionCol="prediction",
                               metricName="rmse")
    # The feature preparation is fitted once and shared by the candidates.
    prep = Pipeline(stages=prepare).fit(fit_rows)
    prepared = prep.transform(data).cache()
    prepared_fit = prepared.where(~F.col("is_holdout") & market & ~in_validation)
    prepared_validation = prepared.where(~F.col("is_holdout") & market & in_validation)
    best = None
    for name, estimator in _candidates(max_iter, max_depth).items():
        model = estimator.fit(prepared_fit)
        error = rmse.evaluate(model.transform(prepared_validation))
        if best is None or error < best[2]:
            best = (name, model, error)
    name, model, _ = best
    data.unpersist()
    scored = model.transform(prepared)
    test = scored.where(F.col("is_holdout") & market)
    holdout_rmse = rmse.evaluate(test)
    mean_price = fit_rows.agg(F.avg("sale_price")).collect()[0][0]
    baseline = (test.agg(F.sqrt(F.avg(F.pow(F.col("sale_price") - F.lit(mean_price), 2))))
                .collect()[0][0])
    return scored.select("unique_id", "parcel_id", "land_use", "sale_ts", "sale_price",
                         F.col("prediction").alias("predicted_price"), "is_holdout",
                         F.lit(name).alias("model"),
                         F.lit(holdout_rmse).alias("holdout_rmse"),
                         F.lit(baseline).alias("baseline_rmse"))


def run_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_model(Tables(spark, data_dir).property_sales())
