import datetime as dt

import pytest

from slatework.plans import report_history as H
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", [(H.run_figures_as_known, H.FIGURES_AS_KNOWN_SQL),
                                     (H.run_reconcile_rollups, H.RECONCILED_ROLLUPS_SQL)],
                         ids=["figures_as_known", "reconcile_rollups"])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def report(location, continent, day, cases, deaths, received):
    """A report made up for the test, received on a day of 2021-05 at a given hour."""
    return ("X", continent, location, dt.date(2021, 5, day), None, None, cases, None, deaths,
            dt.datetime(2021, 5, *received))


@pytest.fixture()
def versions(spark):
    rows = [report("A", "North", 1, 10.0, "1", (2, 8)), report("A", "North", 2, None, "x", (3, 8)),
            report("A", "North", 1, 7.0, "", (5, 8)), report("A", "North", 1, 8.0, "2", (5, 20)),
            report("B", "North", 1, 5.0, "0", (2, 9)), report("B", "North", 1, 5.0, "0", (2, 9)),
            report("North", None, 1, 13.4, "2", (6, 1)), report("World", None, 1, 20.0, "2", (6, 1)),
            report("World", None, 9, None, "3", (9, 1)), report("High income", None, 1, 99.0, "9", (6, 1))]
    schema = ("iso_code string, continent string, location string, date date, population double, total_cases double, "
              "new_cases double, total_deaths string, new_deaths string, reported_at timestamp")
    return H.report_versions(spark.createDataFrame(rows, schema))


def test_past_figures_ignore_later_revisions(versions):
    known = {(r.location, r.as_of.day): tuple(r)[2:] for r in H.figures_as_known(versions).collect()}
    first, second = dt.date(2021, 5, 1), dt.date(2021, 5, 2)
    assert known == {("A", 2): (1, first, 10.0, 1, 10.0), ("A", 3): (2, second, 10.0, 1, 10.0),
                     ("A", 5): (2, second, 8.0, 2, 25.0), ("B", 2): (1, first, 5.0, 0, 0.0)}


def test_rollups_that_differ_from_their_countries_are_listed(versions):
    found = sorted((r.location, r.date.day, *tuple(r)[2:]) for r in H.reconcile_rollups(versions).collect())
    assert found == [("World", 1, 2, 20.0, 13.0, 2, 2), ("World", 9, 0, 0.0, 0.0, 3, 0)]
