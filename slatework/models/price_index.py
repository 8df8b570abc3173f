"""Quarterly house price index from repeat sales.

The logarithm of a price is modelled as an effect of the parcel plus one of the
quarter, by least squares.  Parcel effects are eliminated parcel by parcel, which
leaves one equation per quarter; Spark sums their coefficients over all parcels,
and only that small system is solved outside Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.plans.property import clean
from slatework.sources.tables import Tables

PLACEHOLDER_PARCEL = "000 00 0 000.00"


def quarter_equations(cleaned: DataFrame) -> DataFrame:
    """The normal equations by quarter, as (quarter, other, sales, weight, target).

    ``weight`` is the coefficient of the quarter ``other`` in the equation of
    ``quarter``.  The row where both are equal also has the equation's
    ``target`` and the quarter's number of ``sales``.
    """
    by_quarter = (cleaned.where((F.col("sale_price") > 0) & F.col("sale_date").isNotNull()
                                & (F.col("parcel_id") != PLACEHOLDER_PARCEL))
                  .groupBy("parcel_id", F.to_date(F.date_trunc("quarter", "sale_date")).alias("quarter"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("sale_price")).alias("total")))
    # A parcel's array has at most one entry per quarter, however many its sales.
    parcels = (by_quarter.groupBy("parcel_id")
               .agg(F.collect_list(F.struct("quarter", "n", "total")).alias("own"),
                    F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
               .where(F.size("own") > 1))
    pairs = (parcels.select("own", "all_n", "all_total", F.explode("own").alias("a"))
             .select("a", "all_n", "all_total", F.explode("own").alias("b")))
    same = F.col("a.quarter") == F.col("b.quarter")
    return (pairs.groupBy(F.col("a.quarter").alias("quarter"), F.col("b.quarter").alias("other"))
            .agg(F.sum(F.when(same, F.col("a.n")).otherwise(0)).alias("sales"),
                 F.sum(F.when(same, F.col("a.n")).otherwise(0)
                       - F.col("a.n") * F.col("b.n") / F.col("all_n")).alias("weight"),
                 F.sum(F.when(same, F.col("a.total") - F.col("a.n") * F.col("all_total") / F.col("all_n"))
                       .otherwise(0.0)).alias("target")))


def price_index(cleaned: DataFrame) -> DataFrame:
    """(quarter, sales, price_index), 100 in the earliest quarter.

    Only parcels sold in two or more quarters count.  A quarter that no chain of
    such parcels links to the earliest one has a NULL index.
    """
    # At most one row per pair of calendar quarters.
    rows = quarter_equations(cleaned).collect()
    quarters = sorted({row.quarter for row in rows})
    at = {quarter: i for i, quarter in enumerate(quarters)}
    weights, target, sales = np.zeros((len(at), len(at))), np.zeros(len(at)), [0] * len(at)
    for row in rows:
        weights[at[row.quarter], at[row.other]] = row.weight
        if row.quarter == row.other:
            target[at[row.quarter]], sales[at[row.quarter]] = row.target, row.sales
    linked, found = set(), {0} if quarters else set()
    while found:
        linked |= found
        found = {int(j) for i in found for j in np.flatnonzero(weights[i])} - linked
    # The earliest quarter's effect is 0, so its equation and column drop out.
    others = sorted(linked - {0})
    effects = dict(zip(others, np.linalg.solve(weights[np.ix_(others, others)], target[others])))
    effects[0] = 0.0
    return cleaned.sparkSession.createDataFrame(
        [(quarter, sales[i], float(100 * np.exp(effects[i])) if i in effects else None)
         for i, quarter in enumerate(quarters)], "quarter date, sales long, price_index double")


def run_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_index(clean(Tables(spark, data_dir).property_sales()))
