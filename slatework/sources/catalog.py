"""Catalog helpers: namespaces, typed tables, stored results and views.

Parquet tables cannot be updated in place, so every change produces a new
DataFrame that is written once; a stored result replaces the earlier table of
the same name so that jobs can run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slatework.session import fresh_table_location


def quote(name: str) -> str:
    """Backtick-quote each part of a possibly qualified name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None,
                     use: bool = True) -> None:
    """Create a database if needed and optionally make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}{where}")
    if use:
        spark.catalog.setCurrentDatabase(name)


def _check_replaceable(spark: SparkSession, name: str) -> None:
    """Refuse to replace a managed table: dropping it would delete files this
    library did not write.  Tables written here are external (they live in
    their own fresh folder), so replacing one only moves the catalog entry."""
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "TEMPORARY", "VIEW"):
            raise ValueError(f"{name} is a {table_type.lower()} table; "
                             "choose another name or drop it yourself")


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 replace: bool = True) -> DataFrame:
    """Create an empty typed Parquet table (replacing an earlier one).

    The table lives in a fresh warehouse folder, so files of an earlier
    table of the same name never leak into it.
    """
    if replace:
        _check_replaceable(spark, name)
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = fresh_table_location(spark, name)
    spark.sql(f"CREATE TABLE {quote(name)} ({columns}) USING parquet "
              f"LOCATION '{location}'")
    return spark.table(name)


def append_rows(df: DataFrame, name: str) -> DataFrame:
    """Append rows to an existing table by column name, keeping duplicates.

    Values are cast to the table's declared column types.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    aligned = df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                          for f in target.fields])
    aligned.write.mode("append").insertInto(name)
    return spark.table(name)


def store_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a result as a table, replacing an earlier table of that name.

    Each version is written to a fresh warehouse folder and the catalog entry
    is replaced, so reruns never trip over folders left by earlier sessions.
    """
    _check_replaceable(df.sparkSession, name)
    writer = (df.write.mode("overwrite").format("parquet")
              .option("path", fresh_table_location(df.sparkSession, name)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def parquet_source(path: str) -> str:
    """SQL name of a Parquet folder or file read directly by path."""
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace a view in the catalog, which other sessions can read.

    The text is analysed again on every read, so the view follows the
    current contents of the tables it names.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {sql}")
    return spark.table(name)
