"""Score non-member card holders by their likelihood of joining the programme.

Who joins is learned as of an earlier day: customers who were not members then
are described by their orders in the ``WINDOW_DAYS`` before it, and the label is
whether they joined in the ``HORIZON_DAYS`` after it.  Today's non-members are
scored on the same features as of the last order day.  The model never sees
anything from after the day it looks back from, so it can't tell members by the
point at which their history stops.  Customers are split into training and
hold-out sets by a hash of their id, and the hold-out area under the ROC curve
is reported with every score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.models.split import holdout_flag
from slatework.operators.relational import estimated_bytes
from slatework.plans.loyalty import BONUS_PRODUCT, join_dates, menu_side
from slatework.sources.tables import Tables

WINDOW_DAYS, HORIZON_DAYS = 180, 90
PART_BYTES = 8 << 20  # stored orders that one task groups by day
UNKNOWN_BYTES = 1 << 50  # Spark's estimates are beyond this where it knows no size
PROPENSITY_FEATURES = ["orders", "days_visited", "distinct_items", "spend",
                       "avg_price", "active_days", "bonus_share"]


def order_parts(orders: DataFrame) -> int:
    """As many parts as keep the orders in each few, however many there are."""
    size = estimated_bytes(orders)
    return max(int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               size // PART_BYTES if size < UNKNOWN_BYTES else 1)


def customer_features(orders: DataFrame, menu: DataFrame, memberships: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """One row per card holder who had not joined by ``as_of``.

    Orders are described over the window up to and including ``as_of`` (all 0
    without any); ``label`` is 1 if the customer joined within the horizon.
    """
    holders = (orders.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.min("order_date").alias("_first")))
    start = as_of - dt.timedelta(days=WINDOW_DAYS)
    recent = (orders.where((F.col("order_date") > F.lit(start)) & (F.col("order_date") <= F.lit(as_of)))
              .join(menu_side(menu), on="product_id", how="left"))
    # One row per customer, day and product first, in parts of bounded size: both distinct
    # counts in one aggregate would hold each order three times in a task.
    lines = (recent.repartition(order_parts(orders), "customer_id", "order_date")
             .groupBy("customer_id", "order_date", "product_id").agg(
                 F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spend"), F.count("price").alias("priced"),
                 F.count_if(F.col("product_name") == BONUS_PRODUCT).alias("bonus")))
    days = lines.groupBy("customer_id", "order_date").agg(
        *[F.sum(c).alias(c) for c in ("orders", "spend", "priced", "bonus")])
    items = (lines.select("customer_id", "product_id").distinct()
             .groupBy("customer_id").agg(F.count("product_id").alias("distinct_items")))
    number = lambda value: F.coalesce(value, F.lit(0)).cast("double")
    features = days.groupBy("customer_id").agg(
        number(F.sum("orders")).alias("orders"),
        number(F.count("order_date")).alias("days_visited"),
        number(F.sum("spend")).alias("spend"),
        number(F.try_divide(F.sum("spend"), F.sum("priced"))).alias("avg_price"),
        number(F.datediff(F.max("order_date"), F.min("order_date"))).alias("active_days"),
        number(F.sum("bonus") / F.sum("orders")).alias("bonus_share"))
    features = features.join(items.withColumn("distinct_items", number(F.col("distinct_items"))), "customer_id")
    end = as_of + dt.timedelta(days=HORIZON_DAYS)
    return (holders.join(join_dates(memberships), "customer_id", "left")
            .where(F.col("join_date").isNull() | (F.col("join_date") > F.lit(as_of)))
            .join(features, "customer_id", "left").fillna(0.0, PROPENSITY_FEATURES)
            .withColumn("label", F.coalesce(F.col("join_date") <= F.lit(end), F.lit(False)).cast("double"))
            .withColumn("is_holdout", holdout_flag("customer_id"))
            .select("customer_id", *PROPENSITY_FEATURES, "label", "is_holdout",
                    F.col("join_date").isNotNull().alias("joins_later"),
                    (F.col("_first") <= F.lit(as_of)).alias("known")))


def member_propensity(orders: DataFrame, menu: DataFrame,
                      memberships: DataFrame) -> DataFrame:
    """Propensity to join for every non-member card holder."""
    today = orders.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    past = customer_features(orders, menu, memberships,
                             today - dt.timedelta(days=HORIZON_DAYS)).where("known").cache()
    now = customer_features(orders, menu, memberships, today).where(~F.col("joins_later"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label",
                           regParam=0.01, maxIter=100)])
    model = pipeline.fit(past.where(~F.col("is_holdout")))
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="rawPrediction",
        metricName="areaUnderROC").evaluate(model.transform(past.where(F.col("is_holdout"))))
    past.unpersist()
    return model.transform(now).select(
        "customer_id", vector_to_array("probability")[1].alias("propensity"),
        *PROPENSITY_FEATURES, F.lit(auc).alias("holdout_auc"))


def run_member_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return member_propensity(t.orders(), t.menu(), t.memberships())
