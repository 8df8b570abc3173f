import datetime as dt

import pytest

from slatework.functions.columns import parse_count, percent
from slatework.operators.relational import running_total
from slatework.plans import epidemic as E
from tests.oracle import assert_same, duck

CASES = [
    (E.run_reporting_delay, E.REPORTING_DELAY_SQL),
    (E.run_all_reports, E.ALL_REPORTS_SQL),
    (E.run_country_reports, E.COUNTRY_REPORTS_SQL),
    (E.run_core_series, E.CORE_SERIES_SQL),
    (E.run_fatality_rate, E.FATALITY_RATE_SQL),
    (E.run_infection_rate, E.INFECTION_RATE_SQL),
    (E.run_top_infection, E.TOP_INFECTION_SQL),
    (E.run_top_deaths, E.TOP_DEATHS_SQL),
    (E.run_continent_peak, E.CONTINENT_PEAK_SQL),
    (E.run_rollup_peak, E.ROLLUP_PEAK_SQL),
    (E.run_global_totals, E.GLOBAL_TOTALS_SQL),
    (E.run_daily_global_totals, E.DAILY_GLOBAL_TOTALS_SQL),
    (E.run_vaccination_join, E.VACCINATION_JOIN_SQL),
    (E.run_running_vaccinations, E.RUNNING_VACCINATIONS_SQL),
    (E.run_vaccinated_percentage, E.VACCINATED_PERCENTAGE_SQL),
    (E.run_vaccination_view, E.VACCINATION_VIEW_REFERENCE_SQL),
    (E.run_weekly_new_cases, E.WEEKLY_NEW_CASES_SQL),
    (E.run_rolling_7day_cases, E.ROLLING_7DAY_CASES_SQL),
    (E.run_unmatched_vaccinations, E.UNMATCHED_VACCINATIONS_SQL),
    (E.run_country_summary, E.COUNTRY_SUMMARY_SQL),
    (E.run_validate_reports, E.REPORT_FAULTS_SQL),
    (E.run_fatality_by_coverage, E.FATALITY_BY_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_parse_count_cases(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), ("solo",), (None,), ("-3",),
                                ("99999999999999999999",), ("1.5",)], "v string")
    got = [r[0] for r in df.select(parse_count("v")).collect()]
    assert got == [12, 0, None, None, -3, None, None]


def test_percent_guards_zero(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(percent("a", "b")).collect()] == [25.0, None, None]


def test_running_total_shares_equal_days_and_starts_null(spark):
    df = spark.createDataFrame(
        [("x", 0, None), ("x", 1, 1), ("x", 1, 2), ("x", 2, None), ("y", 0, 5)],
        "k string, d int, v long")
    got = sorted(tuple(r) for r in running_total(df, ["k"], "d", df.v, "t").collect())
    assert [r[3] for r in got] == [None, 1 + 2, 1 + 2, 3, 5]


def test_running_total_last_equals_sum(spark, data_root):
    from pyspark.sql import functions as F
    df = E.run_running_vaccinations(spark, f"{data_root}/odd")
    per_location = df.groupBy("location").agg(
        F.max_by("rolling_people_vaccinated", "date").alias("last"),
        F.sum(parse_count("new_vaccinations")).alias("total"))
    assert per_location.where(~F.col("last").eqNullSafe(F.col("total"))).count() == 0


def test_view_is_replaced_on_republish(spark, data_root):
    first = E.publish_vaccination_view(spark, f"{data_root}/odd").count()
    again = E.publish_vaccination_view(spark, f"{data_root}/sf0.01")
    assert spark.table(E.VACCINATION_VIEW).count() == again.count()
    assert first > 0


def test_view_reads_the_current_files(spark, data_root, scratch_dir):
    import os
    import shutil
    for name in ("case_reports", "vaccinations"):
        os.makedirs(f"{scratch_dir}/{name}.parquet")
        shutil.copy(f"{data_root}/odd/{name}.parquet",
                    f"{scratch_dir}/{name}.parquet/part-0.parquet")
    E.publish_vaccination_view(spark, scratch_dir)
    before = spark.table(E.VACCINATION_VIEW).count()
    # A second delivery of the same vaccination rows doubles every match.
    shutil.copy(f"{data_root}/odd/vaccinations.parquet",
                f"{scratch_dir}/vaccinations.parquet/part-1.parquet")
    assert spark.table(E.VACCINATION_VIEW).count() == 2 * before


def test_approx_locations_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = dict(duck(data_dir).sql(
        "SELECT date, COUNT(DISTINCT location) FROM case_reports GROUP BY 1").fetchall())
    got = {r.date: r.approx_locations
           for r in E.run_distinct_locations_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
