"""Catalog helpers: typed tables, appends that keep duplicates, reruns."""

import datetime as dt

from pyspark.sql import types as T

from slatework.sources import catalog


def test_typed_table_appends_and_reruns(spark):
    catalog.create_namespace(spark, "catalog_test_ns", use=False)
    schema = T.StructType([T.StructField("customer_id", T.StringType()),
                           T.StructField("order_date", T.DateType()),
                           T.StructField("product_id", T.IntegerType())])
    catalog.create_table(spark, "catalog_test_ns.orders", schema)
    # Made-up rows for the test; the repeated row is a second purchase.
    rows = spark.createDataFrame(
        [("A", dt.date(2021, 1, 1), 1), ("A", dt.date(2021, 1, 1), 1), (None, None, None)],
        "customer_id string, order_date date, product_id long")
    loaded = catalog.append_rows(rows, "catalog_test_ns.orders")
    assert loaded.count() == 3
    assert dict(loaded.dtypes)["product_id"] == "int"
    # Creating it again gives an empty table, whatever the earlier run left.
    catalog.create_table(spark, "catalog_test_ns.orders", schema)
    assert spark.table("catalog_test_ns.orders").count() == 0


def test_stored_result_is_replaced(spark):
    first = catalog.store_table(spark.range(4), "catalog_test_result")
    assert first.count() == 4
    second = catalog.store_table(spark.range(9), "catalog_test_result")
    assert second.count() == 9


def test_published_view_is_read_from_another_session(spark, data_root):
    from slatework.plans import epidemic
    rows = epidemic.publish_vaccination_view(spark, f"{data_root}/sf0.001").count()
    assert spark.newSession().table(epidemic.VACCINATION_VIEW).count() == rows > 0
