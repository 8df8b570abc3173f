"""Customers over time: spells of visits, monthly statements and the audiences of items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.functions.columns import utc_date
from slatework.plans.loyalty import matched_orders, points_expr
from slatework.session import job_folder
from slatework.sources import catalog
from slatework.sources.keyed import KeyedTable
from slatework.sources.tables import Tables

AUDIENCE_TABLE = "item_audiences"
SKETCH_SIZE = 14  # 2**14 customers kept of each audience: errors of about 1 % of the larger one


def visit_spells(orders: DataFrame, lapse_days: int = 30) -> DataFrame:
    """Each customer's spells of visits; more than ``lapse_days`` without one end a spell.

    Orders are counted per customer and day first, so a busy account brings one row per
    day to the windows.
    """
    by_day = W.partitionBy("customer_id").orderBy("order_date")
    days = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("orders")))
    gap = F.datediff("order_date", F.lag("order_date").over(by_day))
    spells = (days.withColumn("starts", F.coalesce(gap > lapse_days, F.lit(True)).cast("int"))
              .withColumn("spell", F.sum("starts").over(by_day).cast("int")).groupBy("customer_id", "spell")
              .agg(F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"),
                   F.count(F.lit(1)).alias("visit_days"), F.sum("orders").alias("orders")))
    back = F.lead("first_day").over(W.partitionBy("customer_id").orderBy("spell"))
    return spells.withColumn("days_away", F.datediff(back, "last_day"))


def issue_statements(orders: DataFrame, menu: DataFrame, table_dir: str) -> DataFrame:
    """Issue each customer's points statements for the months that have none yet.

    An order goes on the statement of the month in which it was uploaded; points of
    orders from earlier months are shown apart.  Statements are stored by month, and
    a stored month is never written again, so uploads must be complete up to the last
    month that they reach.  Returns all statements.
    """
    spark, month = orders.sparkSession, F.trunc(utc_date("recorded_at"), "month")
    table = KeyedTable(spark, table_dir, spark.createDataFrame([], (
        "customer_id string, month date, opening_points long, late_points long, new_points long, closing_points long")).schema,
        ["customer_id", "month"], F.col("month"))
    number = F.year("month") * 12 + F.month("month")
    late = F.col("order_date") < F.col("month")
    earned = (matched_orders(orders.where(F.col("customer_id").isNotNull()).withColumn("month", month)
                             .where(number > table.batch()), menu)
              .where(F.col("price").isNotNull()).groupBy("customer_id", "month")
              .agg(F.sum(F.when(late, points_expr()).otherwise(0)).alias("late_points"),
                   F.sum(F.when(late, 0).otherwise(points_expr())).alias("new_points")))
    last = earned.agg(F.max(number)).first()[0]
    if last is not None:
        held = table.read().groupBy("customer_id").agg(F.max_by("closing_points", "month").alias("held"))
        so_far = W.partitionBy("customer_id").orderBy("month").rowsBetween(W.unboundedPreceding, W.currentRow)
        closing = F.coalesce("held", F.lit(0)) + F.sum(F.col("late_points") + F.col("new_points")).over(so_far)
        table.replace(earned.join(held, "customer_id", "left").withColumn("closing_points", closing).withColumn(
            "opening_points", F.col("closing_points") - F.col("late_points") - F.col("new_points")), last)
    return table.read()


def store_audiences(orders: DataFrame, menu: DataFrame, table: str = AUDIENCE_TABLE) -> DataFrame:
    """Store a summary of who bought each item in each month."""
    bought = matched_orders(orders.where(F.col("customer_id").isNotNull()), menu)
    return catalog.store_table(
        bought.groupBy(F.col("product_name").alias("item"), F.trunc("order_date", "month").alias("month"))
        .agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("audience")), table)


def bought_without(audiences: DataFrame, first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """How many customers bought one item and never another in a span of months.

    Answered from the stored summaries alone: a span's audience is the union of its
    months'.  There is one row per item of the menu on both sides of the pairs.
    """
    if first_month:
        audiences = audiences.where(F.col("month") >= first_month)
    if last_month:
        audiences = audiences.where(F.col("month") <= last_month)
    items = audiences.groupBy("item").agg(F.theta_union_agg("audience", SKETCH_SIZE).alias("audience"))
    others = items.select(F.col("item").alias("other_item"), F.col("audience").alias("others"))
    return (items.join(F.broadcast(others), F.col("item") != F.col("other_item"))
            .select("item", "other_item", F.theta_sketch_estimate(F.theta_difference("audience", "others")).alias("approx_customers")))


def run_visit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_spells(Tables(spark, data_dir).orders())


def run_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return issue_statements(tables.orders(), tables.menu(), job_folder(spark, "monthly-statements", data_dir))


def run_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return bought_without(store_audiences(tables.orders(), tables.menu()))


VISIT_SPELLS_SQL = """
WITH days AS (
  SELECT customer_id, order_date, COUNT(*) AS orders FROM diner_orders
  WHERE customer_id IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) <= 30 AS goes_on
  FROM days),
numbered AS (
  SELECT *, CAST(SUM(CASE WHEN goes_on THEN 0 ELSE 1 END)
                 OVER (PARTITION BY customer_id ORDER BY order_date) AS INT) AS spell
  FROM marked),
spells AS (
  SELECT customer_id, spell, MIN(order_date) AS first_day, MAX(order_date) AS last_day,
         COUNT(*) AS visit_days, CAST(SUM(orders) AS BIGINT) AS orders
  FROM numbered GROUP BY ALL)
SELECT *, CAST(LEAD(first_day) OVER (PARTITION BY customer_id ORDER BY spell) - last_day AS INT) AS days_away
FROM spells
"""

MONTHLY_STATEMENTS_SQL = """
WITH earned AS (
  SELECT customer_id, CAST(date_trunc('month', recorded_at) AS DATE) AS month, order_date,
         price * CASE WHEN product_name = 'sushi' THEN 20 ELSE 10 END AS points
  FROM diner_orders JOIN menu_items USING (product_id)
  WHERE customer_id IS NOT NULL AND price IS NOT NULL),
monthly AS (
  SELECT customer_id, month, CAST(SUM(CASE WHEN order_date < month THEN points ELSE 0 END) AS BIGINT) AS late_points,
         CAST(SUM(CASE WHEN order_date < month THEN 0 ELSE points END) AS BIGINT) AS new_points
  FROM earned GROUP BY ALL),
closed AS (
  SELECT *, CAST(SUM(late_points + new_points) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS closing_points
  FROM monthly)
SELECT customer_id, month, closing_points - late_points - new_points AS opening_points, late_points, new_points,
       closing_points
FROM closed
"""
