"""One row per parcel of land, from its cleaned sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.plans.property import CLEANED_SQL, clean
from slatework.session import written
from slatework.sources import catalog
from slatework.sources.tables import Tables

NO_PARCEL = "000 00 0 000.00"  # stands for sales of land that has no number
REGISTER_TABLE = "parcel_register"
UNPLACED_TABLE = "sales_without_parcel"
# What the latest sale, the latest with an owner and the latest with a valuation say.
SALE = {"sale_date": "last_sale_date", "sale_price": "last_sale_price", "land_use": "land_use",
        "property_split_address": "property_split_address", "property_split_city": "property_split_city"}
OWNER = ["owner_name", "owner_split_address", "owner_split_city", "owner_split_state"]
VALUES = ["land_value", "building_value", "total_value"]


def parcel_register(cleaned: DataFrame) -> DataFrame:
    """Each parcel's address, latest sale, last known owner and valuation.

    These are grouped maxima, which each task takes over its own sales first.
    """
    order = F.struct("sale_date", "unique_id")

    def latest(columns: list[str], known: str | None = None):
        return F.max_by(F.struct(*columns), F.when(F.col(known).isNotNull(), order) if known else order)
    parcels = (cleaned.where(F.col("parcel_id") != NO_PARCEL).groupBy("parcel_id")
               .agg(F.count(F.lit(1)).alias("sales"), latest(list(SALE)).alias("sale"),
                    latest(OWNER, "owner_name").alias("owner"), latest(VALUES, "total_value").alias("valuation")))
    return parcels.select("parcel_id", "sales", *[F.col(f"sale.{c}").alias(name) for c, name in SALE.items()],
                          *[f"owner.{c}" for c in OWNER], *[f"valuation.{c}" for c in VALUES])


def store_register(sales: DataFrame, register: str = REGISTER_TABLE, unplaced: str = UNPLACED_TABLE) -> DataFrame:
    """Store the register, and the cleaned sales that name no parcel in a table of their own."""
    cleaned = written(clean(sales), "cleaned_sales")
    catalog.store_table(cleaned.where(F.col("parcel_id").isNull() | (F.col("parcel_id") == NO_PARCEL)), unplaced)
    return catalog.store_table(parcel_register(cleaned), register)


def run_parcel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_register(Tables(spark, data_dir).property_sales())


PARCEL_REGISTER_SQL = f"""
WITH sales AS (SELECT *, (sale_date, unique_id) AS place FROM ({CLEANED_SQL})
               WHERE parcel_id <> '{NO_PARCEL}'),
last_sale AS (SELECT * FROM sales QUALIFY ROW_NUMBER() OVER (PARTITION BY parcel_id ORDER BY place DESC) = 1),
last_owner AS (SELECT * FROM sales WHERE owner_name IS NOT NULL
               QUALIFY ROW_NUMBER() OVER (PARTITION BY parcel_id ORDER BY place DESC) = 1),
last_values AS (SELECT * FROM sales WHERE total_value IS NOT NULL
                QUALIFY ROW_NUMBER() OVER (PARTITION BY parcel_id ORDER BY place DESC) = 1)
SELECT s.parcel_id, (SELECT COUNT(*) FROM sales x WHERE x.parcel_id = s.parcel_id) AS sales,
       s.sale_date AS last_sale_date, s.sale_price AS last_sale_price, s.land_use,
       s.property_split_address, s.property_split_city,
       o.owner_name, o.owner_split_address, o.owner_split_city, o.owner_split_state,
       v.land_value, v.building_value, v.total_value
FROM last_sale s LEFT JOIN last_owner o USING (parcel_id) LEFT JOIN last_values v USING (parcel_id)
"""
