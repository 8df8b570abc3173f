"""Generic operators on small frames built here, including NULL keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slatework.operators import relational as R
from slatework.operators.graph import connected_components
from tests.oracle import rows_of


@pytest.fixture()
def no_auto_broadcast(spark):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def _orders(spark):
    """Made-up till rows: one busy account, a NULL customer, a repeated row."""
    rows = [("h", dt.date(2021, 1, d % 5 + 1), d) for d in range(200)]
    rows += [("a", dt.date(2021, 1, 1), 1), (None, dt.date(2021, 1, 2), 2),
             ("b", dt.date(2021, 1, 3), 3), ("b", dt.date(2021, 1, 3), 3)]
    return spark.createDataFrame(rows, "customer_id string, order_date date, product_id int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_to_written_equals_plain_join(spark, no_auto_broadcast, how):
    orders = _orders(spark)
    members = spark.createDataFrame([("h", dt.date(2021, 1, 2)), ("b", None)],
                                    "customer_id string, join_date date")
    joined = R.join_to_written(orders, members, ["customer_id"], how)
    plain = orders.join(members, ["customer_id"], how)
    assert sorted(rows_of(joined), key=repr) == sorted(rows_of(plain), key=repr)


def test_long_chains_and_busy_values_are_fully_grouped(spark):
    # Nodes 0 to 299 are linked one to the next; 1000 to 1199 share one value.
    chain = [(i, f"link {i + j}") for i in range(300) for j in (0, 1)]
    busy = [(i, "shared") for i in range(1000, 1200)]
    members = spark.createDataFrame([*chain, *busy, (5000, None)], "node long, via string")
    got = dict(map(tuple, connected_components(members, "node", "via").collect()))
    assert got == {**{i: 0 for i in range(300)}, **{i: 1000 for i in range(1000, 1200)}, 5000: 5000}


def test_bounded_broadcast_falls_back_beyond_the_bound(spark, no_auto_broadcast):
    small = spark.range(5)
    big = spark.range(50)
    plan = big.join(R.bounded_broadcast(big, 10), "id")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    plan = big.join(R.bounded_broadcast(small, 10), "id")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_rows_at_extreme_keeps_ties_and_repeats(spark, no_auto_broadcast):
    got = R.rows_at_extreme(_orders(spark), ["customer_id"], "order_date", "min")
    by_customer = {}
    for r in got.collect():
        by_customer.setdefault(r.customer_id, []).append(r.product_id)
    assert sorted(by_customer["b"]) == [3, 3]
    assert None not in by_customer
    assert len(by_customer["h"]) == 40


def test_earliest_on_or_after_breaks_ties_by_product(spark, no_auto_broadcast):
    orders = _orders(spark)
    anchors = spark.createDataFrame([("h", dt.date(2021, 1, 3))],
                                    "customer_id string, join_date date")
    got = R.earliest_on_or_after(orders, anchors, "customer_id", "order_date", "join_date",
                                 [F.col("product_id")]).collect()
    assert [(r.customer_id, r.order_date, r.product_id) for r in got] == [
        ("h", dt.date(2021, 1, 3), 2)]
