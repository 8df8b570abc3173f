"""Every version of the epidemic reports, and what was known when.

A report for one location and day may be followed by others with revised figures.
Each version counts from its receipt until the next one's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.functions.columns import parse_count, percent, utc_date
from slatework.plans.epidemic import countries, rollups
from slatework.sources.tables import Tables

WORLD = "World"
# Of different rows with one time of receipt, the greatest by these stands for the version.
FIGURES = ["total_cases", "new_cases", "total_deaths", "iso_code", "continent", "population", "new_deaths"]
EXACT = "decimal(38,9)"  # sums that are taken back later leave nothing behind


def report_versions(reports: DataFrame) -> DataFrame:
    """One row per location, date and time of receipt, with ``version``, its number, and
    ``current_until``, the next version's receipt; NULL for the version that still holds."""
    kept = (reports.groupBy("location", "date", "reported_at").agg(F.max(F.struct(*FIGURES)).alias("figures"))
            .select("location", "date", "reported_at", "figures.*"))
    by_receipt = W.partitionBy("location", "date").orderBy("reported_at")
    return (kept.withColumns({"version": F.row_number().over(by_receipt),
                              "current_until": F.lead("reported_at").over(by_receipt)})
            .select("iso_code", "continent", "location", "date", "population", "total_cases", "new_cases",
                    "total_deaths", "new_deaths", "reported_at", "version", "current_until"))


def figures_as_known(versions: DataFrame) -> DataFrame:
    """Each country's totals as they were known at the end of every day with news of it.

    A version adds its figures on the day of its receipt and takes them back on the day
    of the next one's, so the totals of all past days are one running sum, however many
    dates they cover.
    """
    receipt = utc_date("reported_at")
    # Only the last version that is received on a day is known at its end.
    daily = (countries(versions).groupBy("location", "date", receipt.alias("day"))
             .agg(F.max_by(F.struct(F.col("new_cases").cast(EXACT).alias("cases"),
                                    parse_count("new_deaths").cast(EXACT).alias("deaths")), "reported_at").alias("now")))
    of_date = W.partitionBy("location", "date").orderBy("day")
    news = daily.withColumn("before", F.lag("now").over(of_date)).withColumn("first", F.lag("day").over(of_date).isNull())

    def change(name: str) -> list:
        now, before = F.col(f"now.{name}"), F.col(f"before.{name}")
        return [F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).alias(name),
                F.sum(now.isNotNull().cast("int") - before.isNotNull().cast("int")).alias(f"with_{name}")]
    changes = news.groupBy("location", F.col("day").alias("as_of")).agg(
        F.count_if("first").alias("dates"), F.max("date").alias("last"), *change("cases"), *change("deaths"))
    so_far = W.partitionBy("location").orderBy("as_of").rowsBetween(W.unboundedPreceding, W.currentRow)

    def total(name: str, kind: str):
        return F.when(F.sum(f"with_{name}").over(so_far) > 0, F.sum(name).over(so_far)).cast(kind)
    return (changes.select("location", "as_of", F.sum("dates").over(so_far).alias("reported_days"),
                           F.max("last").over(so_far).alias("last_date"), total("cases", "double").alias("total_cases"),
                           total("deaths", "long").alias("total_deaths"))
            .withColumn("death_percentage", percent("total_deaths", "total_cases")))


def reconcile_rollups(versions: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Days on which a delivered continent or world figure isn't the sum of its countries.

    Countries are added up per continent and for the world in one pass.  Missing figures
    count as 0, and cases less than ``tolerance`` apart agree.
    """
    current = versions.where(F.col("current_until").isNull()).select(
        "continent", "location", "date", F.coalesce("new_cases", F.lit(0.0)).alias("cases"),
        F.coalesce(parse_count("new_deaths"), F.lit(0)).alias("deaths"))
    sums = (countries(current).groupingSets([["date"], ["date", "continent"]], "date", "continent")
            .agg(F.grouping("continent").alias("all"), F.count(F.lit(1)).alias("countries"),
                 F.sum("cases").alias("country_cases"), F.sum("deaths").alias("country_deaths"))
            .withColumn("location", F.when(F.col("all") == 1, WORLD).otherwise(F.col("continent")))
            .where(f"all = 1 OR continent <> '{WORLD}'"))
    covering = countries(current).select(F.col("continent").alias("location")).distinct()
    reported = rollups(current)
    reported = reported.where(F.col("location") == WORLD).union(
        reported.where(F.col("location") != WORLD).join(covering, "location", "left_semi").select(*reported.columns))
    both = reported.join(sums.drop("continent"), ["location", "date"], "left").select(
        "location", "date", F.coalesce("countries", F.lit(0)).alias("countries"), F.col("cases").alias("reported_cases"),
        F.coalesce("country_cases", F.lit(0.0)).alias("country_cases"), F.col("deaths").alias("reported_deaths"),
        F.coalesce("country_deaths", F.lit(0)).alias("country_deaths"))
    return both.where((F.abs(F.col("reported_cases") - F.col("country_cases")) >= tolerance)
                      | (F.col("reported_deaths") != F.col("country_deaths")))


# ------------------------------------------------------- reference SQL

_DEATHS = ("CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') "
           "THEN TRY_CAST(trim(new_deaths) AS BIGINT) END")

REPORT_VERSIONS_SQL = """
WITH kept AS (
  SELECT * FROM case_reports
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY location, date, reported_at
    ORDER BY total_cases DESC NULLS LAST, new_cases DESC NULLS LAST, total_deaths DESC NULLS LAST,
             iso_code DESC NULLS LAST, continent DESC NULLS LAST, population DESC NULLS LAST,
             new_deaths DESC NULLS LAST) = 1)
SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths,
       new_deaths, reported_at,
       CAST(ROW_NUMBER() OVER later AS INT) AS version, LEAD(reported_at) OVER later AS current_until
FROM kept WINDOW later AS (PARTITION BY location, date ORDER BY reported_at)
"""

FIGURES_AS_KNOWN_SQL = f"""
WITH versions AS ({REPORT_VERSIONS_SQL}),
received AS (
  SELECT location, date, reported_at, CAST(reported_at AS DATE) AS day, new_cases, {_DEATHS} AS new_deaths
  FROM versions WHERE continent IS NOT NULL),
known AS (
  SELECT d.location, d.day AS as_of, r.date, ARG_MAX({{'c': r.new_cases, 'd': r.new_deaths}}, r.reported_at) AS f
  FROM (SELECT DISTINCT location, day FROM received) d
  JOIN received r ON r.location = d.location AND r.day <= d.day
  GROUP BY ALL)
SELECT location, as_of, COUNT(*) AS reported_days, MAX(date) AS last_date, SUM(f.c) AS total_cases,
       CAST(SUM(f.d) AS BIGINT) AS total_deaths,
       CASE WHEN SUM(f.c) <> 0 THEN SUM(f.d) / SUM(f.c) * 100 END AS death_percentage
FROM known GROUP BY location, as_of
"""

RECONCILED_ROLLUPS_SQL = f"""
WITH latest AS (
  SELECT continent, location, date, COALESCE(new_cases, 0) AS cases, COALESCE({_DEATHS}, 0) AS deaths
  FROM ({REPORT_VERSIONS_SQL}) WHERE current_until IS NULL),
compared AS (
  SELECT r.location, r.date, r.cases, r.deaths, COUNT(c.location) AS countries,
         COALESCE(SUM(c.cases), 0) AS country_cases, CAST(COALESCE(SUM(c.deaths), 0) AS BIGINT) AS country_deaths
  FROM latest r
  LEFT JOIN latest c ON c.continent IS NOT NULL AND c.date = r.date
                     AND (r.location = '{WORLD}' OR c.continent = r.location)
  WHERE r.continent IS NULL AND (r.location = '{WORLD}' OR r.location IN (SELECT continent FROM latest))
  GROUP BY ALL)
SELECT location, date, countries, cases AS reported_cases, country_cases, deaths AS reported_deaths, country_deaths
FROM compared WHERE abs(cases - country_cases) >= 0.5 OR deaths <> country_deaths
"""


# ------------------------------------------------------- jobs

def run_figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return figures_as_known(report_versions(Tables(spark, data_dir).case_reports()))


def run_reconcile_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_rollups(report_versions(Tables(spark, data_dir).case_reports()))
