import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slatework.plans import customers as C
from slatework.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [(C.run_visit_spells, C.VISIT_SPELLS_SQL),
                                     (C.run_monthly_statements, C.MONTHLY_STATEMENTS_SQL)],
                         ids=["visit_spells", "monthly_statements"])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_issued_statements_stay_as_they_are(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    tables, path = Tables(spark, data_dir), f"{scratch_dir}/statements"
    until = F.col("recorded_at") < dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)
    first = {tuple(r) for r in C.issue_statements(tables.orders().where(until), tables.menu(), path).collect()}
    files = {f"{folder}/{name}" for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}
    before = {f: pq.read_table(f, partitioning=None) for f in files}
    everything = C.issue_statements(tables.orders(), tables.menu(), path)
    assert first < {tuple(r) for r in everything.collect()}
    assert all(pq.read_table(f, partitioning=None).equals(t) for f, t in before.items())
    assert_same(everything, duck(data_dir), C.MONTHLY_STATEMENTS_SQL)


@pytest.mark.parametrize("first,last", [(None, None), (dt.date(2021, 2, 1), dt.date(2021, 6, 1))])
def test_audiences_are_close_to_exact_counts(spark, data_root, first, last):
    tables = Tables(spark, f"{data_root}/sf0.01")
    stored = C.store_audiences(tables.orders(), tables.menu(), "tested_audiences")
    found = {(r.item, r.other_item): r.approx_customers for r in C.bought_without(stored, first, last).collect()}
    names, bought = {r.product_id: r.product_name for r in tables.menu().collect()}, {}
    for r in tables.orders().collect():
        month = r.order_date.replace(day=1)
        if r.customer_id and r.product_id in names and (first or month) <= month <= (last or month):
            bought.setdefault(names[r.product_id], set()).add(r.customer_id)
    assert set(found) == {(a, b) for a in bought for b in bought if a != b}
    for (a, b), estimate in found.items():
        assert abs(estimate - len(bought[a] - bought[b])) <= 0.05 * len(bought[a] | bought[b])
