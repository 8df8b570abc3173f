"""Structured Streaming jobs: ingestion, running totals and incremental merges.

Every job reads a landing folder as a file stream (one or more Parquet files
per arrival, selected by a glob), keeps its progress in a checkpoint folder
and writes results so that stopping and restarting at any point neither
loses nor repeats a row:

* ingestion uses the file sink, whose commit log makes appends exactly-once;
* running totals keep their state in the state store, and merges read the stored
  rows of the keys that a batch names; both then replace the rows of these keys in
  a :class:`~slatework.sources.keyed.KeyedTable`, which takes each batch once and
  switches to it when it is complete.

Each ``run_*`` function processes everything available and returns when it
is done (``availableNow``), which is also how a scheduled job would run it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatework.functions.columns import parse_count
from slatework.operators.relational import bounded_broadcast, estimated_bytes
from slatework.plans import property as property_plan
from slatework.plans.epidemic import (COUNTRY_DAYS_VIEW_SQL, country_month_days, latest_reading,
                                      latest_report_per_day, without_trailing_spaces)
from slatework.plans.loyalty import MENU_BROADCAST_MAX_ROWS, points_expr
from slatework.plans.report_history import report_versions
from slatework.session import job_folder
from slatework.sources import catalog
from slatework.sources.keyed import KeyedTable
from slatework.sources.tables import (CASE_REPORT_SCHEMA, DINER_ORDER_SCHEMA,
                                      PROPERTY_SALE_SCHEMA, VACCINATION_SCHEMA, Tables)

def file_stream(spark: SparkSession, source_dir: str, glob: str,
                schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over what ``glob`` matches in ``source_dir``.

    A match may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}")


def _held(merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``merge`` with its batch, which it reads several times, kept by the executors meanwhile."""
    def run(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            merge(held, batch_id)
        finally:
            held.unpersist()
    return run


def _run_until_done(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


# ------------------------------------------------------------- ingestion

def ingest(spark: SparkSession, source_dir: str, glob: str, schema: T.StructType,
           table_dir: str, checkpoint_dir: str, partition_by: list[str],
           max_files_per_trigger: int | None = None, spread: int = 2) -> DataFrame:
    """Append every arriving row to a partitioned Parquet table, exactly once.

    Rows are cast to ``schema`` on read; late rows simply land in their
    (older) partition.  Returns the stored table as committed so far.
    """
    stream = file_stream(spark, source_dir, glob, schema, max_files_per_trigger)
    # Rows of one partition value are gathered into a few tasks (a stable
    # hash of the row spreads a busy value over ``spread`` tasks), so each
    # micro-batch writes a few files per partition instead of one per task.
    salt = F.pmod(F.xxhash64(*schema.fieldNames()), F.lit(spread))
    stream = stream.repartition(*[F.col(c) for c in partition_by], salt)
    _run_until_done(stream.writeStream.format("parquet")
                    .option("path", table_dir)
                    .option("checkpointLocation", checkpoint_dir)
                    .partitionBy(*partition_by)
                    .outputMode("append"))
    return spark.read.parquet(table_dir).select(*schema.fieldNames())


# ------------------------------------------------------- running totals

def _kept_current(totals: DataFrame, table_dir: str, checkpoint_dir: str, keys: list[str]) -> DataFrame:
    """Store what a streaming aggregate says of each key; returns the current rows."""
    table = KeyedTable(totals.sparkSession, table_dir, totals.schema, keys)
    _run_until_done(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
                    .foreachBatch(table.replace))
    return table.read()


def points_totals(spark: SparkSession, source_dir: str, glob: str,
                  order_schema: T.StructType, menu: DataFrame,
                  table_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each customer's loyalty points current as till rows stream in.

    The streaming aggregation holds one running sum per customer in the
    state store; each micro-batch writes the customers it changed.  Returns
    the current totals (customer_id, total_points).
    """
    orders = file_stream(spark, source_dir, glob, order_schema, max_files_per_trigger)
    priced = orders.join(
        bounded_broadcast(menu.select("product_id", "product_name", "price"),
                          MENU_BROADCAST_MAX_ROWS),
        on="product_id", how="inner")
    totals = priced.groupBy("customer_id").agg(F.sum(points_expr()).alias("total_points"))
    return _kept_current(totals, table_dir, checkpoint_dir, ["customer_id"])


def daily_revenue(spark: SparkSession, source_dir: str, glob: str,
                  order_schema: T.StructType, menu: DataFrame,
                  table_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Items and revenue per order date, revised as late uploads arrive.

    The state is one row per order date, which is little enough to keep for
    good, so an upload counts however late it is.  Returns (order_date, items, revenue).
    """
    orders = file_stream(spark, source_dir, glob, order_schema, max_files_per_trigger)
    priced = orders.join(bounded_broadcast(menu.select("product_id", "price"),
                                           MENU_BROADCAST_MAX_ROWS),
                         on="product_id", how="inner")
    daily = priced.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast("long")).alias("revenue"))
    return _kept_current(daily, table_dir, checkpoint_dir, ["order_date"])


# ---------------------------------------------------------------- merges

def _table_exists(spark: SparkSession, path: str) -> bool:
    """True once a first write has created the table folder.

    Reads of the folder pass the schema explicitly, so a folder whose first
    write was interrupted reads as empty rather than failing.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def upsert_latest(stream: DataFrame, latest: Callable[[DataFrame], DataFrame], table_dir: str,
                  checkpoint_dir: str) -> DataFrame:
    """Keep a current table of one row per location and day.

    ``latest`` picks these rows from any number of reports and keeps their
    columns.  The table is stored by month, and late and revised reports (weeks,
    not years, after their date) fall in a few recent months, so no others are
    read.  A batch carrying older reports never displaces newer ones.
    """
    table = KeyedTable(stream.sparkSession, table_dir, stream.schema, ["location", "date"], F.trunc("date", "month"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.replace(latest(table.rows_of(batch).unionByName(batch)), batch_id)
    _run_until_done(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_held(merge)))
    return table.read()


def upsert_reports(spark: SparkSession, source_dir: str, glob: str,
                   schema: T.StructType, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest case report per location and day."""
    stream = file_stream(spark, source_dir, glob, schema, max_files_per_trigger)
    return upsert_latest(stream, latest_report_per_day, table_dir, checkpoint_dir)


def keep_report_versions(spark: SparkSession, source_dir: str, glob: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every version of each location's daily report, with the time in which it was current.

    A batch rewrites the versions of the locations and dates that it names; a report
    received earlier but delivered later takes its place among them.
    """
    stream = file_stream(spark, source_dir, glob, CASE_REPORT_SCHEMA, max_files_per_trigger)
    schema = report_versions(spark.createDataFrame([], CASE_REPORT_SCHEMA)).schema
    table = KeyedTable(spark, table_dir, schema, ["location", "date"], F.trunc("date", "month"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.replace(report_versions(table.rows_of(batch).select(*batch.columns).union(batch)), batch_id)
    _run_until_done(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_held(merge)))
    return table.read()


DASHBOARD_VIEW = "country_days_dashboard"


def refresh_dashboard(spark: SparkSession, source_dir: str, base_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Take up new case and vaccination reports in the country-day table that dashboards read.

    The table is kept in blocks of one location and month.  A block has the doses
    summed up within it, and a small table has those of the months before, so a late
    report rewrites its own block and its location's monthly sums, not the days after
    it.  The view that dashboards read is pointed at the new versions of both at once.
    """
    def arriving(name: str, schema: T.StructType) -> DataFrame:
        rows = without_trailing_spaces(file_stream(spark, source_dir, f"{name}.parquet*", schema, max_files_per_trigger))
        return rows.withColumn("month", F.trunc("date", "month"))
    reports = arriving("case_reports", CASE_REPORT_SCHEMA)
    doses = arriving("vaccinations", VACCINATION_SCHEMA).select(
        "location", "date", "reported_at", parse_count("new_vaccinations").alias("new_vaccinations"), "month")
    both = reports.select("location", "month", F.struct(*reports.columns).alias("report"), F.lit(None).alias("dose")).union(
        doses.select("location", "month", F.lit(None), F.struct(*doses.columns)))

    def table(name: str, schema: T.StructType, keys: list[str]) -> KeyedTable:
        by_month = "month" in keys
        return KeyedTable(spark, f"{base_dir}/{name}", schema, keys, F.col("month") if by_month else None)
    block = ["location", "month"]
    current_reports, current_doses = table("reports", reports.schema, block), table("doses", doses.schema, block)
    days = table("days", country_month_days(*[spark.createDataFrame([], s) for s in (reports.schema, doses.schema)]).schema, block)
    sums = table("months", T.StructType([days.schema["location"], days.schema["month"], T.StructField("doses", T.LongType()),
                                         T.StructField("before", T.LongType())]), ["location"])
    earlier = W.partitionBy("location").orderBy("month").rowsBetween(W.unboundedPreceding, -1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        for kept, name, latest in ((current_reports, "report", latest_report_per_day),
                                   (current_doses, "dose", latest_reading)):
            new = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            merged = latest(kept.rows_of(new).union(new))
            kept.replace(merged.withColumn("month", F.trunc("date", "month")), batch_id)
        changed = batch.select(*block).distinct()
        days.replace(country_month_days(current_reports.rows_of(changed), current_doses.rows_of(changed)), batch_id)
        new = days.rows_of(changed).groupBy(*block).agg(F.sum("new_vaccinations").alias("doses"))
        others = sums.rows_of(changed).join(changed, block, "left_anti").select(*new.columns)
        sums.replace(others.union(new).withColumn("before", F.sum("doses").over(earlier)), batch_id)

    _run_until_done(both.writeStream.option("checkpointLocation", f"{base_dir}/checkpoint").foreachBatch(_held(merge)))
    return catalog.publish_view(spark, DASHBOARD_VIEW, COUNTRY_DAYS_VIEW_SQL.format(days=days.sql(), months=sums.sql()))


def incremental_clean(spark: SparkSession, source_dir: str, glob: str,
                      schema: T.StructType, raw_dir: str, cleaned_dir: str,
                      checkpoint_dir: str, buckets: int = 64,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the cleaned property table equal to cleaning all rows so far.

    Filling and de-duplication only compare sales of the same parcel, so a batch
    cleans the parcels it names again, from all their sales, and leaves the others
    as they are.  Sales without a parcel are never filled; of these only the copies
    of new ones are looked at.  ``buckets`` must stay the same for the life of the
    tables.
    """
    copies = "copies_of"  # what sales without a parcel have in common with their copies
    keys, spread = ["parcel_id", copies], F.pmod(F.xxhash64("parcel_id", copies), F.lit(buckets)).cast("int")
    stream = file_stream(spark, source_dir, glob, schema, max_files_per_trigger).withColumn(
        copies, F.when(F.col("parcel_id").isNull(), F.xxhash64(*property_plan.DUPLICATE_KEYS)))
    cleaned_schema = property_plan.clean(spark.createDataFrame([], stream.schema)).schema
    raw = KeyedTable(spark, raw_dir, stream.schema, keys, spread)
    cleaned = KeyedTable(spark, cleaned_dir, cleaned_schema, keys, spread)

    def merge(batch: DataFrame, batch_id: int) -> None:
        raw.replace(raw.rows_of(batch).unionByName(batch), batch_id)
        cleaned.replace(property_plan.clean(raw.rows_of(batch)), batch_id)
    _run_until_done(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_held(merge)))
    return cleaned.read().drop(copies)


# ------------------------------------------- jobs over a table folder
#
# Each job keeps its tables and progress in one folder per source, so running
# it again takes up only what has arrived since.

def run_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the till uploads into an orders table partitioned by order date."""
    base = job_folder(spark, "diner-orders-ingest", data_dir)
    return ingest(spark, data_dir, "diner_orders.parquet*", DINER_ORDER_SCHEMA,
                  f"{base}/table", f"{base}/checkpoint", ["order_date"])


def run_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every customer's loyalty points current."""
    base = job_folder(spark, "customer-points", data_dir)
    return points_totals(spark, data_dir, "diner_orders.parquet*", DINER_ORDER_SCHEMA,
                         Tables(spark, data_dir).menu(), f"{base}/totals",
                         f"{base}/checkpoint")


def run_daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep items and revenue by order date current."""
    base = job_folder(spark, "revenue-by-day", data_dir)
    return daily_revenue(spark, data_dir, "diner_orders.parquet*", DINER_ORDER_SCHEMA,
                         Tables(spark, data_dir).menu(), f"{base}/totals",
                         f"{base}/checkpoint")


def run_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest report by location and day current."""
    base = job_folder(spark, "current-case-reports", data_dir)
    return upsert_reports(spark, data_dir, "case_reports.parquet*", CASE_REPORT_SCHEMA,
                          f"{base}/table", f"{base}/checkpoint")


def run_reports_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all versions of the case reports."""
    base = job_folder(spark, "all-case-reports", data_dir)
    return keep_report_versions(spark, data_dir, "case_reports.parquet*", f"{base}/table", f"{base}/checkpoint")


def run_refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the country-day table for dashboards current."""
    return refresh_dashboard(spark, data_dir, job_folder(spark, "country-day-blocks", data_dir))


def _bucket_count(spark: SparkSession, path: str, sales: DataFrame) -> int:
    """The number of parcel buckets, chosen when the table is created and kept.

    About one bucket per 128 MB of sales at that time, at least four.
    """
    if not _table_exists(spark, path):
        count = max(4, -(-estimated_bytes(sales) // (128 << 20)))
        spark.range(count, count + 1).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]


def run_incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the cleaned property table current."""
    base = job_folder(spark, "current-property-sales", data_dir)
    buckets = _bucket_count(spark, f"{base}/buckets", Tables(spark, data_dir).property_sales())
    return incremental_clean(spark, data_dir, "property_sales.parquet*",
                             PROPERTY_SALE_SCHEMA, f"{base}/raw", f"{base}/cleaned",
                             f"{base}/checkpoint", buckets=buckets)


# ------------------------------------------------------- reference SQL

INGESTED_ORDERS_SQL = """
SELECT customer_id, order_date, product_id, recorded_at FROM diner_orders
"""

DAILY_REVENUE_SQL = """
SELECT o.order_date, COUNT(*) AS items, CAST(SUM(m.price) AS BIGINT) AS revenue
FROM diner_orders o JOIN menu_items m ON o.product_id = m.product_id
GROUP BY o.order_date
"""

LATEST_REPORTS_SQL = """
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       total_deaths, new_deaths, reported_at
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY location, date
        ORDER BY reported_at DESC NULLS LAST, total_cases DESC NULLS LAST,
                 new_cases DESC NULLS LAST, total_deaths DESC NULLS LAST,
                 iso_code DESC NULLS LAST, continent DESC NULLS LAST,
                 population DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn
      FROM case_reports)
WHERE rn = 1
"""
