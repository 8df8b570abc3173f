"""Streaming jobs: results after arrivals in several files, with a restart
between arrivals, equal the batch answers over all rows."""

import os

import pyarrow.parquet as pq
import pytest

from slatework.plans import epidemic as E
from slatework.plans import loyalty as L
from slatework.plans import property as P
from slatework.plans import report_history as H
from slatework.sources.tables import (CASE_REPORT_SCHEMA, DINER_ORDER_SCHEMA,
                                      PROPERTY_SALE_SCHEMA, Tables)
from slatework.streaming import jobs as S
from tests.oracle import assert_same, duck


def _land(src_file, landing, order_by, parts, prefix):
    """Split a table into ``parts`` arrival files in ``order_by`` order."""
    table = pq.read_table(src_file).sort_by(order_by)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        path = os.path.join(landing, f"{prefix}-{i:03d}.parquet")
        files.append((path, table.slice(bounds[i], bounds[i + 1] - bounds[i])))
    return files


def _arrive(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


@pytest.fixture()
def landing(scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    os.makedirs(path)
    return path


def test_ingest_is_exactly_once_across_restart(spark, data_root, scratch_dir, landing):
    data_dir = f"{data_root}/odd"
    files = _land(f"{data_dir}/diner_orders.parquet", landing, "recorded_at", 4, "orders")
    table, ck = f"{scratch_dir}/table", f"{scratch_dir}/ck"
    _arrive(files[:2])
    S.ingest(spark, landing, "orders-*.parquet", DINER_ORDER_SCHEMA, table, ck,
             ["order_date"], max_files_per_trigger=1)
    _arrive(files[2:])
    # Restart from the same checkpoint; the first two files must not repeat.
    S.ingest(spark, landing, "orders-*.parquet", DINER_ORDER_SCHEMA, table, ck,
             ["order_date"], max_files_per_trigger=1)
    result = S.ingest(spark, landing, "orders-*.parquet", DINER_ORDER_SCHEMA, table, ck,
                      ["order_date"])
    assert_same(result, duck(data_dir), "SELECT * FROM diner_orders")


def test_points_stream_equals_batch_points(spark, data_root, scratch_dir, landing):
    data_dir = f"{data_root}/odd"
    files = _land(f"{data_dir}/diner_orders.parquet", landing, "recorded_at", 3, "orders")
    menu = Tables(spark, data_dir).menu()
    args = (landing, "orders-*.parquet", DINER_ORDER_SCHEMA, menu,
            f"{scratch_dir}/log", f"{scratch_dir}/ck")
    _arrive(files[:1])
    S.points_totals(spark, *args, max_files_per_trigger=1)
    _arrive(files[1:])
    result = S.points_totals(spark, *args, max_files_per_trigger=1)
    assert_same(result, duck(data_dir), L.POINTS_SQL)


def test_daily_revenue_stream_counts_late_rows(spark, data_root, scratch_dir, landing):
    data_dir = f"{data_root}/odd"
    files = _land(f"{data_dir}/diner_orders.parquet", landing, "recorded_at", 6, "orders")
    menu = Tables(spark, data_dir).menu()
    args = (landing, "orders-*.parquet", DINER_ORDER_SCHEMA, menu,
            f"{scratch_dir}/log", f"{scratch_dir}/ck")
    _arrive(files[:3])
    S.daily_revenue(spark, *args, max_files_per_trigger=1)
    _arrive(files[3:])
    result = S.daily_revenue(spark, *args, max_files_per_trigger=1)
    assert_same(result, duck(data_dir), S.DAILY_REVENUE_SQL)


def test_upsert_keeps_latest_report_across_restart(spark, data_root, scratch_dir, landing):
    data_dir = f"{data_root}/odd"
    files = _land(f"{data_dir}/case_reports.parquet", landing, "reported_at", 5, "reports")
    args = (landing, "reports-*.parquet", CASE_REPORT_SCHEMA,
            f"{scratch_dir}/table", f"{scratch_dir}/ck")
    _arrive(files[:2])
    S.upsert_reports(spark, *args, max_files_per_trigger=1)
    _arrive(files[2:])
    result = S.upsert_reports(spark, *args, max_files_per_trigger=1)
    assert_same(result, duck(data_dir), S.LATEST_REPORTS_SQL)


def test_dashboard_goes_on_with_new_reports_and_is_read_by_other_sessions(
        spark, data_root, scratch_dir, landing):
    data_dir = f"{data_root}/odd"
    files = [_land(f"{data_dir}/{name}.parquet", landing, "reported_at", 4, f"{name}.parquet")
             for name in ("case_reports", "vaccinations")]
    for reports in files:
        _arrive(reports[:2])
    S.refresh_dashboard(spark, landing, f"{scratch_dir}/dashboard", max_files_per_trigger=1)
    for reports in files:
        _arrive(reports[2:])
    S.refresh_dashboard(spark, landing, f"{scratch_dir}/dashboard")
    assert_same(spark.newSession().table(f"{spark.catalog.currentDatabase()}.{S.DASHBOARD_VIEW}"),
                duck(data_dir), E.COUNTRY_DAYS_SQL)


def test_older_batch_never_replaces_newer_row(spark, scratch_dir, landing):
    import datetime as dt
    import pyarrow as pa
    schema = pa.schema([(f.name, t) for f, t in zip(CASE_REPORT_SCHEMA.fields, [
        pa.string(), pa.string(), pa.string(), pa.date32(), pa.float64(), pa.float64(),
        pa.float64(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC")])])

    # Two made-up reports of one location and day, received at different times.
    def row(cases, hour):
        return {"iso_code": "X", "continent": "C", "location": "L",
                "date": dt.date(2021, 1, 1), "population": 1.0, "total_cases": cases,
                "new_cases": 1.0, "total_deaths": "1", "new_deaths": "0",
                "reported_at": dt.datetime(2021, 1, 2, hour, tzinfo=dt.timezone.utc)}

    args = (landing, "r-*.parquet", CASE_REPORT_SCHEMA, f"{scratch_dir}/t", f"{scratch_dir}/c")
    pq.write_table(pa.Table.from_pylist([row(5.0, 10)], schema), f"{landing}/r-0.parquet")
    S.upsert_reports(spark, *args)
    pq.write_table(pa.Table.from_pylist([row(9.0, 3)], schema), f"{landing}/r-1.parquet")
    got = S.upsert_reports(spark, *args).collect()
    assert [r.total_cases for r in got] == [5.0]


def test_incremental_clean_equals_full_clean(spark, data_root, scratch_dir, landing):
    data_dir = f"{data_root}/odd"
    files = _land(f"{data_dir}/property_sales.parquet", landing, "unique_id", 4, "sales")
    args = (landing, "sales-*.parquet", PROPERTY_SALE_SCHEMA, f"{scratch_dir}/raw",
            f"{scratch_dir}/clean", f"{scratch_dir}/ck")
    _arrive(files[:2])
    S.incremental_clean(spark, *args, buckets=8, max_files_per_trigger=1)
    _arrive(files[2:])
    result = S.incremental_clean(spark, *args, buckets=8, max_files_per_trigger=1)
    assert_same(result, duck(data_dir), P.CLEANED_SQL)


@pytest.mark.parametrize("run,sql", [
    (S.run_orders_ingest, "SELECT * FROM diner_orders"),
    (S.run_points_stream, L.POINTS_SQL),
    (S.run_daily_revenue_stream, S.DAILY_REVENUE_SQL),
    (S.run_reports_upsert, S.LATEST_REPORTS_SQL),
    (S.run_incremental_clean, P.CLEANED_SQL),
    (S.run_reports_history, H.REPORT_VERSIONS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_over_table_folder(spark, data_root, run, sql):
    data_dir = f"{data_root}/sf0.01"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_job_reads_a_table_of_part_files_and_goes_on_with_new_ones(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    table = os.path.join(scratch_dir, "diner_orders.parquet")
    os.makedirs(table)
    os.symlink(f"{data_dir}/menu_items.parquet", f"{scratch_dir}/menu_items.parquet")
    files = _land(f"{data_dir}/diner_orders.parquet", table, "recorded_at", 3, "part")
    _arrive(files[:2])
    first = S.run_orders_ingest(spark, scratch_dir).count()
    assert first == sum(chunk.num_rows for _, chunk in files[:2])
    _arrive(files[2:])
    assert_same(S.run_orders_ingest(spark, scratch_dir), duck(data_dir), "SELECT * FROM diner_orders")
    assert_same(S.run_points_stream(spark, scratch_dir), duck(data_dir), L.POINTS_SQL)


def test_points_stream_before_any_arrival_is_empty(spark, data_root, scratch_dir, landing):
    menu = Tables(spark, f"{data_root}/odd").menu()
    result = S.points_totals(spark, landing, "orders-*.parquet", DINER_ORDER_SCHEMA, menu,
                             f"{scratch_dir}/log", f"{scratch_dir}/ck")
    assert result.count() == 0
    assert result.columns == ["customer_id", "total_points"]


def test_daily_revenue_keeps_rows_however_late(spark, data_root, scratch_dir, landing):
    import datetime as dt
    import pyarrow as pa
    schema = pa.schema([("customer_id", pa.string()), ("order_date", pa.date32()),
                        ("product_id", pa.int32()), ("recorded_at", pa.timestamp("us", tz="UTC"))])
    day = dt.date(2021, 3, 1)
    later = day + dt.timedelta(days=400)

    def upload(rows, path):
        # Made-up till uploads: (customer, order day, product, upload time).
        pq.write_table(pa.Table.from_pylist([
            {"customer_id": c, "order_date": d, "product_id": p,
             "recorded_at": dt.datetime(u.year, u.month, u.day, 12, tzinfo=dt.timezone.utc)}
            for c, d, p, u in rows], schema), path)

    menu = spark.createDataFrame([(1, "sushi", 10)], "product_id int, product_name string, price int")
    args = (landing, "orders-*.parquet", DINER_ORDER_SCHEMA, menu,
            f"{scratch_dir}/log", f"{scratch_dir}/ck")
    upload([("c", day, 1, day), ("c", later, 1, later)], f"{landing}/orders-0.parquet")
    S.daily_revenue(spark, *args)
    # The same day again, uploaded 400 days late, after the newer day was seen.
    upload([("d", day, 1, later)], f"{landing}/orders-1.parquet")
    got = {r.order_date: (r.items, r.revenue) for r in S.daily_revenue(spark, *args).collect()}
    assert got == {day: (2, 20), later: (1, 10)}


def test_versions_take_their_place_in_any_order_of_arrival(spark, data_root, scratch_dir, landing):
    data_dir = f"{data_root}/odd"
    files = _land(f"{data_dir}/case_reports.parquet", landing, "reported_at", 4, "reports")
    args = (landing, "reports-*.parquet", f"{scratch_dir}/table", f"{scratch_dir}/ck")
    for arriving in (files[2:3], files[:1], files[3:] + files[1:2]):
        _arrive(arriving)
        result = S.keep_report_versions(spark, *args, max_files_per_trigger=1)
    assert_same(result, duck(data_dir), H.REPORT_VERSIONS_SQL)


def test_a_batch_rewrites_only_the_parcels_it_names(spark, data_root, scratch_dir, landing):
    sales = pq.read_table(f"{data_root}/odd/property_sales.parquet")
    at = next(i for i, p in enumerate(sales["parcel_id"].to_pylist()) if p and i > 100)
    args = (landing, "sales-*.parquet", PROPERTY_SALE_SCHEMA, f"{scratch_dir}/raw", f"{scratch_dir}/clean", f"{scratch_dir}/ck")
    pq.write_table(sales.slice(0, at), f"{landing}/sales-0.parquet")
    S.incremental_clean(spark, *args)
    pq.write_table(sales.slice(at, 1), f"{landing}/sales-1.parquet")
    S.incremental_clean(spark, *args)
    layers = sorted((os.path.getmtime(f"{scratch_dir}/clean/layers/{name}"), name)
                    for name in os.listdir(f"{scratch_dir}/clean/layers"))
    written = spark.read.parquet(f"{scratch_dir}/clean/layers/{layers[-1][1]}")
    assert {r.parcel_id for r in written.collect()} == {sales["parcel_id"][at].as_py()}
