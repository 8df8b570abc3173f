"""Reading the raw tables.

Each table is one Parquet dataset named ``<data_dir>/<name>.parquet``.  The
readers only declare *what* to read; Catalyst prunes columns and pushes
filters into the Parquet scan for every query built on top of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DESCRIPTION_SHARDS = ("app_descriptions_1", "app_descriptions_2",
                      "app_descriptions_3", "app_descriptions_4")

# Declared schemas of the raw exports.  Reading with a schema keeps types
# stable when a source folder holds files written by different producers.
APP_DESCRIPTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("app_desc", T.StringType()),
])

DINER_ORDER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])

MENU_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
])

MEMBERSHIP_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

CASE_REPORT_SCHEMA = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("total_cases", T.DoubleType()),
    T.StructField("new_cases", T.DoubleType()),
    T.StructField("total_deaths", T.StringType()),
    T.StructField("new_deaths", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

VACCINATION_SCHEMA = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("total_vaccinations", T.StringType()),
    T.StructField("people_vaccinated", T.DoubleType()),
    T.StructField("new_vaccinations", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
])

PROPERTY_SALE_SCHEMA = T.StructType([
    T.StructField("unique_id", T.LongType()),
    T.StructField("parcel_id", T.StringType()),
    T.StructField("land_use", T.StringType()),
    T.StructField("property_address", T.StringType()),
    T.StructField("sale_ts", T.TimestampNTZType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("legal_reference", T.StringType()),
    T.StructField("sold_as_vacant", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("owner_address", T.StringType()),
    T.StructField("acreage", T.DoubleType()),
    T.StructField("tax_district", T.StringType()),
    T.StructField("land_value", T.LongType()),
    T.StructField("building_value", T.LongType()),
    T.StructField("total_value", T.LongType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("full_bath", T.IntegerType()),
    T.StructField("half_bath", T.IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table of ``data_dir``; every row and column (scan_table)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def union_by_position(frames: list[DataFrame]) -> DataFrame:
    """Concatenate same-shaped frames by column position, keeping duplicates.

    A union is a narrow operation: partitions are simply concatenated, no
    shuffle is planned.
    """
    return reduce(DataFrame.union, frames)


def read_description_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four description shards as one relation with the declared schema."""
    return union_by_position([
        read_table(spark, data_dir, name, APP_DESCRIPTION_SCHEMA)
        for name in DESCRIPTION_SHARDS])


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name, schema=None):
        return read_table(self.spark, self.data_dir, name, schema)

    def apps(self) -> DataFrame:
        return self._read("apps")

    def descriptions(self) -> DataFrame:
        return read_description_shards(self.spark, self.data_dir)

    def case_reports(self) -> DataFrame:
        return self._read("case_reports", CASE_REPORT_SCHEMA)

    def vaccinations(self) -> DataFrame:
        return self._read("vaccinations", VACCINATION_SCHEMA)

    def orders(self) -> DataFrame:
        return self._read("diner_orders", DINER_ORDER_SCHEMA)

    def menu(self) -> DataFrame:
        return self._read("menu_items", MENU_SCHEMA)

    def memberships(self) -> DataFrame:
        return self._read("memberships", MEMBERSHIP_SCHEMA)

    def property_sales(self) -> DataFrame:
        return self._read("property_sales", PROPERTY_SALE_SCHEMA)
