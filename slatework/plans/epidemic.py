"""Epidemic time-series analyses over daily case reports and vaccinations.

``case_reports`` mixes two grains: rows with a continent are countries, rows
without one are pre-computed roll-ups (continents, World, income groups)
named by their ``location``.  Each analysis states which grain it reads.
Death and dose counts arrive as text and are read with
:func:`slatework.functions.columns.parse_count`.

Scale notes: filters on continent and location reach the Parquet scan.
Running totals are computed over per-(location, day) sums and joined back,
so a location's window holds one row per day, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.functions.columns import is_readable_count, parse_count, percent, utc_date, week_start
from slatework.operators.relational import running_total, split_quarantine, top_k
from slatework.sources import catalog
from slatework.sources.tables import Tables, table_path

DEFAULT_LOCATION = "Kestoria"

def latest_report_per_day(reports: DataFrame) -> DataFrame:
    """One report per (location, date): the latest ``reported_at``; among equal
    times the greatest total_cases, then new_cases, then total_deaths text
    (NULL lowest).  Rows still tied are settled by the remaining columns in
    table order, greatest first, so the choice never depends on arrival
    order.  Identical re-sends collapse to one row."""
    order = ["reported_at", "total_cases", "new_cases", "total_deaths"]
    rest = [c for c in reports.columns if c not in order + ["location", "date"]]
    key_fields = []
    for i, c in enumerate(order):
        key_fields += [F.col(c).isNotNull().alias(f"_p{i}"), F.col(c).alias(f"_v{i}")]
    best = F.max(F.struct(*key_fields, *[F.col(c) for c in rest]))
    picked = reports.groupBy("location", "date").agg(best.alias("_b"))
    return picked.select(*[F.col(c) if c in ("location", "date")
                           else F.col(f"_b._v{order.index(c)}").alias(c) if c in order
                           else F.col(f"_b.{c}").alias(c)
                           for c in reports.columns])


def countries(reports: DataFrame) -> DataFrame:
    """Country rows: those with a continent."""
    return reports.where(F.col("continent").isNotNull())


def rollups(reports: DataFrame) -> DataFrame:
    """Pre-computed roll-up rows: those without a continent."""
    return reports.where(F.col("continent").isNull())


def all_reports(reports: DataFrame) -> DataFrame:
    return reports.orderBy("location", "date")


def country_reports(reports: DataFrame) -> DataFrame:
    return countries(reports).orderBy("location", "date")


def core_series(reports: DataFrame) -> DataFrame:
    return (reports.select("location", "date", "total_cases", "new_cases",
                           "total_deaths", "population")
            .orderBy("location", "date"))


def fatality_rate(reports: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases, for one location."""
    deaths = parse_count("total_deaths")
    return (reports.where(F.col("location") == location)
            .select("location", "date", "total_cases", deaths.alias("total_deaths"),
                    percent(deaths, "total_cases").alias("death_percentage"))
            .orderBy("date"))


def infection_rate(reports: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Cumulative cases as a percentage of population, for one location."""
    return (reports.where(F.col("location") == location)
            .select("location", "date", "total_cases", "population",
                    percent("total_cases", "population").alias("cases_percentage"))
            .orderBy("date"))


def top_infection(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (location, population) groups with the highest infected share."""
    groups = countries(reports).groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_infection_count"),
        F.max(percent("total_cases", "population")).alias("percent_population_infected"))
    return top_k(groups, [F.col("percent_population_infected").desc_nulls_last(),
                          F.col("location").asc(), F.col("population").asc()], k)


def top_deaths(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest peak cumulative deaths."""
    peaks = (countries(reports).groupBy("location")
             .agg(F.max(parse_count("total_deaths")).alias("highest_death_count")))
    return top_k(peaks, [F.col("highest_death_count").desc_nulls_last(),
                         F.col("location").asc()], k)


def continent_peak(reports: DataFrame) -> DataFrame:
    """Each continent's worst single-country cumulative death count."""
    return (countries(reports).groupBy("continent")
            .agg(F.max(parse_count("total_deaths")).alias("highest_death_count"))
            .orderBy(F.col("highest_death_count").desc_nulls_last(), "continent"))


def rollup_peak(reports: DataFrame) -> DataFrame:
    """Peak cumulative deaths of each roll-up location."""
    return (rollups(reports).groupBy("location")
            .agg(F.max(parse_count("total_deaths")).alias("highest_death_count"))
            .orderBy(F.col("highest_death_count").desc_nulls_last(), "location"))


def _case_death_totals(df):
    cases = F.sum("new_cases")
    deaths = F.sum(parse_count("new_deaths"))
    return [cases.alias("total_cases"), deaths.alias("total_deaths"),
            percent(deaths, cases).alias("death_percentage")]


def global_totals(reports: DataFrame) -> DataFrame:
    """Sums of daily cases and deaths over all country rows, one row."""
    return countries(reports).agg(*_case_death_totals(reports))


def daily_global_totals(reports: DataFrame) -> DataFrame:
    """Global daily cases, deaths and death percentage over country rows."""
    return (countries(reports).groupBy("date").agg(*_case_death_totals(reports))
            .orderBy("date"))


def vaccination_join(reports: DataFrame, vaccinations: DataFrame,
                     sort: bool = True) -> DataFrame:
    """Country-day reports paired with same-day vaccination rows."""
    joined = (countries(reports).select("continent", "location", "date", "population")
              .join(vaccinations.select("location", "date", "new_vaccinations"),
                    on=["location", "date"], how="inner")
              .select("continent", "location", "date", "population", "new_vaccinations"))
    return joined.orderBy("continent", "location", "date") if sort else joined


def running_vaccinations(reports: DataFrame, vaccinations: DataFrame,
                         sort: bool = True) -> DataFrame:
    """The country-day join plus each location's cumulative doses by day."""
    joined = vaccination_join(reports, vaccinations, sort=False)
    rolled = running_total(joined, ["location"], "date",
                           parse_count("new_vaccinations"),
                           "rolling_people_vaccinated")
    rolled = rolled.select("continent", "location", "date", "population",
                           "new_vaccinations", "rolling_people_vaccinated")
    return rolled.orderBy("continent", "location", "date") if sort else rolled


def vaccinated_percentage(reports: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cumulative doses as a percentage of population (not capped)."""
    return running_vaccinations(reports, vaccinations, sort=False).withColumn(
        "rolling_percentage", percent("rolling_people_vaccinated", "population"))


def weekly_new_cases(reports: DataFrame) -> DataFrame:
    """New cases, deaths and report rows per country and Monday-started week."""
    return (countries(reports)
            .groupBy("location", week_start("date").alias("week_start"))
            .agg(F.sum("new_cases").alias("new_cases"),
                 F.sum(parse_count("new_deaths")).alias("new_deaths"),
                 F.count(F.lit(1)).alias("report_rows")))


def rolling_7day_cases(reports: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily new cases over the trailing ``days`` calendar days.

    Rows are first reduced to one per (location, date); the window then
    spans calendar days (missing days are simply absent).
    """
    daily = reports.groupBy("location", "date").agg(
        F.sum("new_cases").alias("_sum"),
        F.count("new_cases").alias("_values"),
        F.count(F.lit(1)).alias("_rows"))
    w = (W.partitionBy("location").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "location", "date",
        F.try_divide(F.sum("_sum").over(w), F.sum("_values").over(w))
        .alias("avg_new_cases_7d"),
        F.sum("_rows").over(w).alias("rows_in_window"))


def unmatched_vaccinations(reports: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination rows with no country report of the same location and date."""
    keys = countries(reports).select("location", "date")
    return (vaccinations.join(keys, on=["location", "date"], how="left_anti")
            .select(*vaccinations.columns))


def country_summary(reports: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Peaks, fatality percentage, last report date and total doses per country."""
    peaks = countries(reports).groupBy("location").agg(
        F.max("population").alias("population"),
        F.max("total_cases").alias("peak_cases"),
        F.max(parse_count("total_deaths")).alias("peak_deaths"),
        F.max("date").alias("last_date"))
    doses = (vaccinations.groupBy("location")
             .agg(F.sum(parse_count("new_vaccinations")).alias("total_doses")))
    return (peaks.join(doses, on="location", how="left")
            .select("location", "population", "peak_cases", "peak_deaths",
                    percent("peak_deaths", "peak_cases").alias("fatality_percentage"),
                    "last_date", "total_doses"))


def distinct_locations_approx(reports: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting locations per day."""
    return (reports.groupBy("date")
            .agg(F.approx_count_distinct("location", rsd).alias("approx_locations")))


def reporting_delay(reports: DataFrame) -> DataFrame:
    """Reports and revisions by location and days from their date to their receipt.

    A revision is a row received after the first one of its location and date.
    """
    received = reports.groupBy("location", "date", "reported_at").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("reported_at").over(W.partitionBy("location", "date"))
    delay = F.datediff(utc_date("reported_at"), F.col("date")).cast("int")
    return (received.withColumn("later", F.when(F.col("reported_at") > first, F.col("n")).otherwise(0))
            .groupBy("location", delay.alias("delay_days"))
            .agg(F.sum("n").alias("reports"), F.sum("later").alias("revisions")))


def without_trailing_spaces(reports: DataFrame) -> DataFrame:
    """Reports with one spelling per location."""
    return reports.withColumn("location", F.rtrim("location"))


def latest_reading(doses: DataFrame) -> DataFrame:
    """(location, date, reported_at, new_vaccinations) of the latest report per
    location and date; among equal times the one with the most doses."""
    latest = F.max(F.struct("reported_at", "new_vaccinations"))
    return (doses.groupBy("location", "date").agg(latest.alias("latest"))
            .select("location", "date", "latest.*"))


def country_month_days(reports: DataFrame, doses: DataFrame) -> DataFrame:
    """One row per location and day with cases, deaths and doses, and the doses so far in its month.

    ``reports`` and ``doses`` hold one row per location and date.  Doses count for
    countries only; roll-ups stay in as rows without a continent.
    """
    of_countries = F.when(F.col("continent").isNotNull(), F.col("new_vaccinations"))
    return (reports.join(doses.select("location", "date", "new_vaccinations"), ["location", "date"], "left")
            .withColumns({"total_deaths": parse_count("total_deaths"), "new_deaths": parse_count("new_deaths"),
                          "new_vaccinations": of_countries})
            .select("continent", "location", "date", "population", "total_cases", "new_cases", "total_deaths",
                    "new_deaths", "new_vaccinations",
                    F.sum("new_vaccinations").over(W.partitionBy("location", "month").orderBy("date")).alias("in_month"),
                    "month"))


COUNTRY_DAYS_VIEW_SQL = """
SELECT continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths,
       try_divide(CAST(total_deaths AS DOUBLE), total_cases) * 100 AS death_percentage,
       try_divide(total_cases, population) * 100 AS cases_percentage, new_vaccinations, rolling_people_vaccinated,
       try_divide(CAST(rolling_people_vaccinated AS DOUBLE), population) * 100 AS rolling_percentage
FROM (SELECT *, coalesce(in_month + before, in_month, before) AS rolling_people_vaccinated
      FROM ({days}) JOIN ({months}) USING (location, month) WHERE continent IS NOT NULL)
"""


def fatality_by_coverage(reports: DataFrame, vaccinations: DataFrame, width: int = 10) -> DataFrame:
    """Death percentage of country-days by the share of people vaccinated by then.

    Bands are ``width`` percent wide; the band is NULL where the population is
    not known.  Coverage never falls: it is the highest count reported so far.
    """
    days = (countries(latest_report_per_day(without_trailing_spaces(reports)))
            .select("location", "date", F.struct("population", "new_cases", parse_count("new_deaths")
                                                 .alias("new_deaths")).alias("day")))
    people = (without_trailing_spaces(vaccinations).groupBy("location", "date")
              .agg(F.max("people_vaccinated").alias("people")))
    so_far = F.max("people").over(W.partitionBy("location").orderBy("date"))
    coverage = percent(F.coalesce("people", F.lit(0.0)), "day.population")
    band = F.when(F.col("day.population") > 0, F.floor(coverage / width) * width).cast("int")
    return (days.join(people, ["location", "date"], "full").withColumn("people", so_far)
            .where("day is not null").groupBy(band.alias("coverage_band"))
            .agg(F.count(F.lit(1)).alias("country_days"), F.sum("day.new_cases").alias("new_cases"),
                 F.sum("day.new_deaths").alias("new_deaths"))
            .withColumn("death_percentage", percent("new_deaths", "new_cases")))


def report_fault(reports: DataFrame):
    """Reason a report is unreadable ('total_deaths', 'new_deaths' or 'both')."""
    def bad(c):
        return ~is_readable_count(c)
    td, nd = bad("total_deaths"), bad("new_deaths")
    return (F.when(td & nd, "both").when(td, "total_deaths").when(nd, "new_deaths"))


QUARANTINE_TABLE = "case_reports_quarantine"
CLEAN_TABLE = "case_reports_clean"


def validate_reports(reports: DataFrame, quarantine_table: str = QUARANTINE_TABLE,
                     clean_table: str = CLEAN_TABLE) -> DataFrame:
    """Split reports into a clean table and a quarantine table of unreadable
    death counts; returns the quarantined rows with their reason."""
    good, bad = split_quarantine(reports, report_fault(reports))
    catalog.store_table(good, clean_table)
    return catalog.store_table(bad, quarantine_table)


# ------------------------------------------------------- published view

VACCINATION_VIEW = "percent_population_vaccinated"

_COUNT_SQL = ("CASE WHEN trim({c}) = '' THEN CAST(0 AS BIGINT) "
              "WHEN trim({c}) RLIKE r'^[+-]?[0-9]+\\z' THEN TRY_CAST(trim({c}) AS BIGINT) END")

VACCINATION_VIEW_SQL = f"""
WITH joined AS (
  SELECT r.continent, r.location, r.date, r.population, v.new_vaccinations
  FROM {{reports}} r
  JOIN {{vaccinations}} v ON r.location = v.location AND r.date = v.date
  WHERE r.continent IS NOT NULL),
daily AS (
  SELECT location, date, SUM({_COUNT_SQL.format(c='new_vaccinations')}) AS day_doses
  FROM joined GROUP BY location, date),
totals AS (
  SELECT location, date,
         SUM(day_doses) OVER (PARTITION BY location ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS rolling_people_vaccinated
  FROM daily)
SELECT j.continent, j.location, j.date, j.population, j.new_vaccinations,
       t.rolling_people_vaccinated
FROM joined j JOIN totals t ON j.location = t.location AND j.date = t.date
"""


def publish_vaccination_view(spark: SparkSession, data_dir: str,
                             name: str = VACCINATION_VIEW) -> DataFrame:
    """Publish the cumulative-dose view for dashboards.

    The view is stored as SQL text that names the Parquet sources by path,
    so every read analyses it again and lists the current files: new or
    replaced files show up without republishing.  Publishing again replaces
    the view.
    """
    sql = VACCINATION_VIEW_SQL.format(
        reports=catalog.parquet_source(table_path(data_dir, "case_reports")),
        vaccinations=catalog.parquet_source(table_path(data_dir, "vaccinations")))
    return catalog.publish_view(spark, name, sql)


# ------------------------------------------------------- reference SQL

def _count_sql(c: str) -> str:
    return (f"CASE WHEN trim({c}) = '' THEN CAST(0 AS BIGINT) "
            f"WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS BIGINT) END")


_COUNTRY_DAYS_CTE = f"""
r AS (
  SELECT * REPLACE (rtrim(location) AS location) FROM case_reports
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY rtrim(location), date
    ORDER BY reported_at DESC NULLS LAST, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
             total_deaths DESC NULLS LAST, iso_code DESC NULLS LAST, continent DESC NULLS LAST,
             population DESC NULLS LAST, new_deaths DESC NULLS LAST) = 1),
v AS (
  SELECT rtrim(location) AS location, date, {_count_sql('new_vaccinations')} AS doses FROM vaccinations
  QUALIFY ROW_NUMBER() OVER (PARTITION BY rtrim(location), date
                             ORDER BY reported_at DESC NULLS LAST, doses DESC NULLS LAST) = 1),
country_days AS (
  SELECT r.continent, r.location, r.date, r.population, r.total_cases, r.new_cases,
         {_count_sql('r.total_deaths')} AS total_deaths, {_count_sql('r.new_deaths')} AS new_deaths,
         v.doses AS new_vaccinations,
         CAST(SUM(v.doses) OVER (PARTITION BY r.location ORDER BY r.date) AS BIGINT)
           AS rolling_people_vaccinated
  FROM r LEFT JOIN v ON r.location = v.location AND r.date = v.date
  WHERE r.continent IS NOT NULL)"""

COUNTRY_DAYS_SQL = f"""
WITH {_COUNTRY_DAYS_CTE}
SELECT continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths,
       total_deaths / NULLIF(total_cases, 0) * 100 AS death_percentage,
       total_cases / NULLIF(population, 0) * 100 AS cases_percentage,
       new_vaccinations, rolling_people_vaccinated,
       rolling_people_vaccinated / NULLIF(population, 0) * 100 AS rolling_percentage
FROM country_days
"""

FATALITY_BY_COVERAGE_SQL = f"""
WITH {_COUNTRY_DAYS_CTE},
covered AS (
  SELECT c.*, COALESCE((SELECT MAX(p.people_vaccinated) FROM vaccinations p
                        WHERE rtrim(p.location) = c.location AND p.date <= c.date), 0) AS people
  FROM country_days c)
SELECT CASE WHEN population > 0 THEN CAST(FLOOR(people / population * 100 / 10) * 10 AS INTEGER) END
         AS coverage_band,
       COUNT(*) AS country_days, SUM(new_cases) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths,
       SUM(new_deaths) / NULLIF(SUM(new_cases), 0) * 100 AS death_percentage
FROM covered GROUP BY 1
"""

REPORTING_DELAY_SQL = """
WITH r AS (
  SELECT location, date_diff('day', date, CAST(reported_at AS DATE)) AS delay,
         reported_at > MIN(reported_at) OVER (PARTITION BY location, date) AS later
  FROM case_reports)
SELECT location, CAST(delay AS INTEGER) AS delay_days, COUNT(*) AS reports,
       CAST(SUM(CASE WHEN later THEN 1 ELSE 0 END) AS BIGINT) AS revisions
FROM r GROUP BY location, delay
"""

ALL_REPORTS_SQL = "SELECT * FROM case_reports ORDER BY location, date"

COUNTRY_REPORTS_SQL = """
SELECT * FROM case_reports WHERE continent IS NOT NULL ORDER BY location, date
"""

CORE_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM case_reports ORDER BY location, date
"""

FATALITY_RATE_SQL = f"""
SELECT location, date, total_cases, {_count_sql('total_deaths')} AS total_deaths,
       {_count_sql('total_deaths')} / NULLIF(total_cases, 0) * 100 AS death_percentage
FROM case_reports WHERE location = 'Kestoria' ORDER BY date
"""

INFECTION_RATE_SQL = """
SELECT location, date, total_cases, population,
       total_cases / NULLIF(population, 0) * 100 AS cases_percentage
FROM case_reports WHERE location = 'Kestoria' ORDER BY date
"""

TOP_INFECTION_SQL = """
SELECT location, population, MAX(total_cases) AS highest_infection_count,
       MAX(total_cases / NULLIF(population, 0) * 100) AS percent_population_infected
FROM case_reports WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY percent_population_infected DESC NULLS LAST, location, population NULLS FIRST
LIMIT 10
"""

TOP_DEATHS_SQL = f"""
SELECT location, MAX({_count_sql('total_deaths')}) AS highest_death_count
FROM case_reports WHERE continent IS NOT NULL GROUP BY location
ORDER BY highest_death_count DESC NULLS LAST, location LIMIT 10
"""

CONTINENT_PEAK_SQL = f"""
SELECT continent, MAX({_count_sql('total_deaths')}) AS highest_death_count
FROM case_reports WHERE continent IS NOT NULL GROUP BY continent
ORDER BY highest_death_count DESC
"""

ROLLUP_PEAK_SQL = f"""
SELECT location, MAX({_count_sql('total_deaths')}) AS highest_death_count
FROM case_reports WHERE continent IS NULL GROUP BY location
ORDER BY highest_death_count DESC
"""

GLOBAL_TOTALS_SQL = f"""
SELECT SUM(new_cases) AS total_cases,
       CAST(SUM({_count_sql('new_deaths')}) AS BIGINT) AS total_deaths,
       SUM({_count_sql('new_deaths')}) / NULLIF(SUM(new_cases), 0) * 100 AS death_percentage
FROM case_reports WHERE continent IS NOT NULL
"""

DAILY_GLOBAL_TOTALS_SQL = f"""
SELECT date, SUM(new_cases) AS total_cases,
       CAST(SUM({_count_sql('new_deaths')}) AS BIGINT) AS total_deaths,
       SUM({_count_sql('new_deaths')}) / NULLIF(SUM(new_cases), 0) * 100 AS death_percentage
FROM case_reports WHERE continent IS NOT NULL GROUP BY date ORDER BY date
"""

VACCINATION_JOIN_SQL = """
SELECT r.continent, r.location, r.date, r.population, v.new_vaccinations
FROM case_reports r JOIN vaccinations v ON r.location = v.location AND r.date = v.date
WHERE r.continent IS NOT NULL
ORDER BY r.continent, r.location, r.date
"""

RUNNING_VACCINATIONS_SQL = f"""
SELECT r.continent, r.location, r.date, r.population, v.new_vaccinations,
       CAST(SUM({_count_sql('v.new_vaccinations')}) OVER (
         PARTITION BY r.location ORDER BY r.date) AS BIGINT) AS rolling_people_vaccinated
FROM case_reports r JOIN vaccinations v ON r.location = v.location AND r.date = v.date
WHERE r.continent IS NOT NULL
ORDER BY r.continent, r.location, r.date
"""

VACCINATED_PERCENTAGE_SQL = f"""
WITH x AS (
  SELECT r.continent, r.location, r.date, r.population, v.new_vaccinations,
         CAST(SUM({_count_sql('v.new_vaccinations')}) OVER (
           PARTITION BY r.location ORDER BY r.date) AS BIGINT) AS rolling_people_vaccinated
  FROM case_reports r JOIN vaccinations v ON r.location = v.location AND r.date = v.date
  WHERE r.continent IS NOT NULL)
SELECT *, rolling_people_vaccinated / NULLIF(population, 0) * 100 AS rolling_percentage
FROM x
"""

VACCINATION_VIEW_REFERENCE_SQL = f"""
SELECT r.continent, r.location, r.date, r.population, v.new_vaccinations,
       CAST(SUM({_count_sql('v.new_vaccinations')}) OVER (
         PARTITION BY r.location ORDER BY r.date) AS BIGINT) AS rolling_people_vaccinated
FROM case_reports r JOIN vaccinations v ON r.location = v.location AND r.date = v.date
WHERE r.continent IS NOT NULL
"""

WEEKLY_NEW_CASES_SQL = f"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       SUM(new_cases) AS new_cases,
       CAST(SUM({_count_sql('new_deaths')}) AS BIGINT) AS new_deaths,
       COUNT(*) AS report_rows
FROM case_reports WHERE continent IS NOT NULL GROUP BY 1, 2
"""

ROLLING_7DAY_CASES_SQL = """
WITH d AS (
  SELECT location, date, SUM(new_cases) AS s, COUNT(new_cases) AS n, COUNT(*) AS r
  FROM case_reports GROUP BY location, date)
SELECT location, date,
       SUM(s) OVER w / NULLIF(SUM(n) OVER w, 0) AS avg_new_cases_7d,
       CAST(SUM(r) OVER w AS BIGINT) AS rows_in_window
FROM d
WINDOW w AS (PARTITION BY location ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

UNMATCHED_VACCINATIONS_SQL = """
SELECT v.* FROM vaccinations v
WHERE NOT EXISTS (SELECT 1 FROM case_reports r
                  WHERE r.continent IS NOT NULL AND r.location = v.location
                    AND r.date = v.date)
"""

COUNTRY_SUMMARY_SQL = f"""
WITH p AS (
  SELECT location, MAX(population) AS population, MAX(total_cases) AS peak_cases,
         MAX({_count_sql('total_deaths')}) AS peak_deaths, MAX(date) AS last_date
  FROM case_reports WHERE continent IS NOT NULL GROUP BY location),
d AS (
  SELECT location, CAST(SUM({_count_sql('new_vaccinations')}) AS BIGINT) AS total_doses
  FROM vaccinations GROUP BY location)
SELECT p.location, p.population, p.peak_cases, p.peak_deaths,
       p.peak_deaths / NULLIF(p.peak_cases, 0) * 100 AS fatality_percentage,
       p.last_date, d.total_doses
FROM p LEFT JOIN d ON p.location = d.location
"""

REPORT_FAULTS_SQL = """
WITH b AS (
  SELECT *,
    total_deaths IS NOT NULL AND trim(total_deaths) <> ''
      AND NOT regexp_full_match(trim(total_deaths), '[+-]?[0-9]+') AS td,
    new_deaths IS NOT NULL AND trim(new_deaths) <> ''
      AND NOT regexp_full_match(trim(new_deaths), '[+-]?[0-9]+') AS nd
  FROM case_reports)
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       total_deaths, new_deaths, reported_at,
       CASE WHEN td AND nd THEN 'both' WHEN td THEN 'total_deaths' ELSE 'new_deaths' END
         AS reason
FROM b WHERE td OR nd
"""


# ------------------------------------------------------- jobs (spark, dir)

def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_reports(Tables(spark, data_dir).case_reports())


def run_country_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_reports(Tables(spark, data_dir).case_reports())


def run_core_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_series(Tables(spark, data_dir).case_reports())


def run_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatality_rate(Tables(spark, data_dir).case_reports())


def run_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return infection_rate(Tables(spark, data_dir).case_reports())


def run_top_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_infection(Tables(spark, data_dir).case_reports())


def run_top_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_deaths(Tables(spark, data_dir).case_reports())


def run_continent_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return continent_peak(Tables(spark, data_dir).case_reports())


def run_rollup_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_peak(Tables(spark, data_dir).case_reports())


def run_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_totals(Tables(spark, data_dir).case_reports())


def run_daily_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_global_totals(Tables(spark, data_dir).case_reports())


def run_vaccination_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return vaccination_join(t.case_reports(), t.vaccinations())


def run_running_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return running_vaccinations(t.case_reports(), t.vaccinations())


def run_vaccinated_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return vaccinated_percentage(t.case_reports(), t.vaccinations())


def run_vaccination_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_vaccination_view(spark, data_dir)


def run_weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_new_cases(Tables(spark, data_dir).case_reports())


def run_rolling_7day_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_cases(Tables(spark, data_dir).case_reports())


def run_unmatched_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return unmatched_vaccinations(t.case_reports(), t.vaccinations())


def run_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return country_summary(t.case_reports(), t.vaccinations())


def run_distinct_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_locations_approx(Tables(spark, data_dir).case_reports())


def run_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_delay(Tables(spark, data_dir).case_reports())


def run_validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_reports(Tables(spark, data_dir).case_reports())


def run_fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fatality_by_coverage(t.case_reports(), t.vaccinations())
