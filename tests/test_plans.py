"""Physical-plan properties of the batch analyses.

No query runs Python row by row, builds a Cartesian or nested-loop join, or
funnels rows through a single partition, and scans read only the columns
they use.
"""

import inspect
import re

import pytest

from slatework.plans import apps, epidemic, loyalty, property as prop, report_history

SINKS = {"run_build_catalog", "run_validate_reports", "run_validate_orders",
         "run_load_tables", "run_clean", "run_vaccination_view"}

RUNS = [(m.__name__.rsplit(".", 1)[1], name, fn)
        for m in (apps, epidemic, loyalty, prop, report_history)
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if name.startswith("run_") and name not in SINKS and fn.__module__ == m.__name__]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,run", RUNS, ids=[f"{m}.{n}" for m, n, _ in RUNS])
def test_plan_is_distributed_and_vectorised(spark, data_root, module, name, run):
    plan = _plan(run(spark, f"{data_root}/sf0.01"))
    for word in FORBIDDEN:
        assert word not in plan, word
    # A window or sort without keys would gather every row into one task; only
    # global aggregates, top-k and limits may, of what each task has left.
    lines = plan.splitlines()
    for line, below in zip(lines, lines[1:]):
        if "Exchange SinglePartition" in line:
            assert re.search(r"Aggregate\(keys=\[\], functions=\[partial_|LocalLimit", below) or name in {
                "run_distinct_ids", "run_best_seller", "run_lowest_genres", "run_top_deaths", "run_top_infection"}, below


def test_scans_prune_columns(spark, data_root):
    plan = _plan(loyalty.run_total_spend(spark, f"{data_root}/sf0.01"))
    assert "recorded_at" not in plan
    plan = _plan(apps.run_per_genre(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<prime_genre:string>" in plan


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(epidemic.run_fatality_rate(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(location), EqualTo(location,Kestoria)]" in plan
    plan = _plan(loyalty.run_promo_points(spark, f"{data_root}/sf0.01"))
    assert "LessThanOrEqual(order_date,2021-01-31)" in plan
