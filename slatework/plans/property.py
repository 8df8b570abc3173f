"""Property-sale record cleaning and the reports built on the cleaned table.

Each step is a transform of the whole table that takes and returns a
DataFrame, so the cleaning job is one chain of lazy transforms and a single
write.  Column names are parameters with the property-sale names as defaults.

Scale notes: a placeholder parcel and the NULL parcel may hold a large share
of all sales.  Filling looks up one donor address per parcel from a grouped
``min`` (partially aggregated) and joins it only to the rows that lack an
address; duplicates are removed with a grouped ``min`` over the five
identifying fields, which spreads a hot parcel over its distinct sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.functions.columns import (date_only, owner_address_parts, recode,
                                         split_first)
from slatework.operators.graph import connected_components
from slatework.operators.relational import count_if, join_to_written, number_rows
from slatework.sources import catalog
from slatework.sources.tables import Tables

DUPLICATE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_ts",
                  "legal_reference"]
RAW_COLUMNS = ["property_address", "owner_address", "tax_district", "sale_ts"]
VACANT_CODES = {"Y": "Yes", "N": "No"}
CLEANED_TABLE = "property_sales_cleaned"


def standardize_date(df: DataFrame, src: str = "sale_ts",
                     dst: str = "sale_date") -> DataFrame:
    """Add a date-only copy of the sale time (no time-zone shift)."""
    return df.withColumn(dst, date_only(src))


def fill_candidates(df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id",
                    col: str = "property_address") -> DataFrame:
    """Every (address-less sale, other sale of the same parcel) pairing.

    The output is as large as the pairings themselves: a parcel with m
    address-less sales and n sales yields m * (n - 1) rows.
    """
    takers = (df.where(F.col(col).isNull() & F.col(key).isNotNull())
              .select(id_col, key, col))
    # Only parcels with an address-less sale can donate to anyone.
    donors = (df.where(F.col(key).isNotNull())
              .select(F.col(id_col).alias("donor_unique_id"), key,
                      F.col(col).alias("donor_address"))
              .join(takers.select(key).distinct(), on=key, how="left_semi"))
    pairs = (takers.join(donors, key)
             .where(F.col(id_col) != F.col("donor_unique_id")))
    return pairs.select(id_col, key, col, "donor_unique_id", "donor_address",
                        F.col("donor_address").alias("filled_address"))


def fill_from_peers(df: DataFrame, key: str = "parcel_id",
                    col: str = "property_address") -> DataFrame:
    """Fill a missing ``col`` with the smallest present value of its ``key``.

    Present values never change and a NULL key neither gives nor receives.
    Only the rows that lack a value are joined; the others pass straight
    through without a shuffle.
    """
    donors = (df.where(F.col(key).isNotNull() & F.col(col).isNotNull())
              .groupBy(key).agg(F.min(col).alias("_donor")))
    present = df.where(F.col(col).isNotNull() | F.col(key).isNull())
    missing = (join_to_written(df.where(F.col(col).isNull() & F.col(key).isNotNull()),
                           donors, [key], "left")
               .withColumn(col, F.col("_donor"))
               .select(*df.columns))
    return present.unionByName(missing)


def remaining_nulls(df: DataFrame, col: str = "property_address") -> DataFrame:
    """Rows that still lack ``col``."""
    return df.where(F.col(col).isNull())


def split_address(df: DataFrame, col: str = "property_address") -> DataFrame:
    """Street and city, split at the first comma (city keeps its spaces)."""
    street, city = split_first(col, ",")
    return df.withColumns({"property_split_address": street,
                           "property_split_city": city})


def split_owner(df: DataFrame, col: str = "owner_address") -> DataFrame:
    """Street, city and state of the owner address, counted from the right."""
    street, city, state = owner_address_parts(col)
    return df.withColumns({"owner_split_address": street,
                           "owner_split_city": city,
                           "owner_split_state": state})


def value_counts(df: DataFrame, col: str = "sold_as_vacant") -> DataFrame:
    """Number of non-NULL values per distinct value (the NULL group shows 0)."""
    return df.groupBy(col).agg(F.count(col).alias("value_count"))


def recode_vacant(df: DataFrame, col: str = "sold_as_vacant",
                  mapping: dict | None = None) -> DataFrame:
    """Recode exact 'Y'/'N' to 'Yes'/'No'; everything else passes through."""
    return df.withColumn(col, recode(col, mapping or VACANT_CODES))


def flag_duplicates(df: DataFrame, keys: list[str] | None = None,
                    id_col: str = "unique_id") -> DataFrame:
    """Number the records of each repeated sale 1..n by id.
    """
    return number_rows(df, keys or DUPLICATE_KEYS, id_col, "row_num")


def deduplicate(df: DataFrame, keys: list[str] | None = None,
                id_col: str = "unique_id") -> DataFrame:
    """Keep the lowest-id record of each group of equal ``keys`` (NULLs equal).

    The survivor is a grouped ``min`` over (id, row), which aggregates
    partially before the shuffle, so large groups cost no more than small.
    """
    keys = keys or DUPLICATE_KEYS
    others = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[F.col(c) for c in [id_col] + [o for o in others if o != id_col]]))
    kept = df.groupBy(*keys).agg(best.alias("_row"))
    return kept.select(*[F.col(k) if k in keys else F.col(f"_row.{k}")
                         for k in df.columns])


def duplicate_report(df: DataFrame, keys: list[str] | None = None,
                     id_col: str = "unique_id") -> DataFrame:
    """Each repeated sale: copies, the kept id and the dropped ids."""
    keys = keys or DUPLICATE_KEYS
    groups = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(id_col).alias("kept_unique_id"),
        F.array_sort(F.collect_list(id_col)).alias("_ids"))
    return (groups.where(F.col("copies") > 1)
            .select(*keys, "copies", "kept_unique_id",
                    F.slice("_ids", 2, F.size("_ids")).alias("dropped_unique_ids")))


def drop_raw_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Drop the raw columns replaced by cleaned ones; unknown names are an error."""
    names = names or RAW_COLUMNS
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"columns not present: {unknown}")
    return df.drop(*names)


def clean(df: DataFrame) -> DataFrame:
    """The whole cleaning: date, fill, split, recode, deduplicate, prune."""
    return (df.transform(standardize_date)
            .transform(fill_from_peers)
            .transform(split_address)
            .transform(split_owner)
            .transform(recode_vacant)
            .transform(deduplicate)
            .transform(drop_raw_columns))


def store_clean(df: DataFrame, table: str = CLEANED_TABLE) -> DataFrame:
    """Clean and write the result as ``table``; returns the stored table."""
    return catalog.store_table(clean(df), table)


def conflicting_addresses(df: DataFrame) -> DataFrame:
    """Parcels whose sales carry two or more distinct addresses."""
    per_address = (df.where(F.col("parcel_id").isNotNull())
                   .groupBy("parcel_id", "property_address")
                   .agg(F.count(F.lit(1)).alias("_n")))
    parcels = per_address.groupBy("parcel_id").agg(
        F.count("property_address").alias("distinct_addresses"),
        F.min("property_address").alias("smallest_address"),
        F.sum("_n").alias("sales"))
    return parcels.where(F.col("distinct_addresses") >= 2)


def sales_by_city_year(cleaned: DataFrame) -> DataFrame:
    """Sales, mean and total price per normalised city and year."""
    return (cleaned.groupBy(F.upper(F.trim("property_split_city")).alias("city"),
                            F.year("sale_date").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.avg("sale_price").alias("avg_price"),
                 F.sum("sale_price").alias("total_price")))


def sale_value_ratio(cleaned: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Sale price against assessed total value per land use and sale year.

    Only market sales (positive price) of assessed parcels (positive total
    value) count.  Reports the mean ratio and how many sales fall below
    ``low`` or above ``high`` times the assessment.
    """
    ratio = F.col("sale_price") / F.col("total_value")
    assessed = cleaned.where((F.col("sale_price") > 0) & (F.col("total_value") > 0))
    return (assessed.groupBy("land_use", F.year("sale_date").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("sales"), F.avg(ratio).alias("avg_ratio"),
                 count_if(ratio < low).cast("long").alias("below_low"),
                 count_if(ratio > high).cast("long").alias("above_high")))


def owner_parcel_groups(df: DataFrame) -> DataFrame:
    """Parcels linked through shared owner addresses, as connected holdings."""
    labels = connected_components(df.select("parcel_id", "owner_address"),
                                  "parcel_id", "owner_address")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (join_to_written(labels, sizes, ["component"])
            .select("parcel_id", F.col("component").alias("group_id"), "group_size"))


def price_quantiles_approx(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile sale price per tax district.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups
    are aggregated partially before the shuffle; with accuracy 10 000 the
    rank error is at most n / 10 000.
    """
    return df.groupBy("tax_district").agg(
        F.count("sale_price").alias("sales"),
        F.percentile_approx("sale_price", 0.5, accuracy).alias("median_price"),
        F.percentile_approx("sale_price", 0.9, accuracy).alias("p90_price"))


# ------------------------------------------------------- reference SQL

SALE_DATE_SQL = "SELECT *, CAST(sale_ts AS DATE) AS sale_date FROM property_sales"

FILL_CANDIDATES_SQL = """
SELECT a.unique_id, a.parcel_id, a.property_address, b.unique_id AS donor_unique_id,
       b.property_address AS donor_address, b.property_address AS filled_address
FROM property_sales a JOIN property_sales b
  ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

_FILLED = """
filled AS (
  SELECT p.* REPLACE (
    CASE WHEN p.property_address IS NULL AND p.parcel_id IS NOT NULL
         THEN (SELECT MIN(q.property_address) FROM property_sales q
               WHERE q.parcel_id = p.parcel_id AND q.unique_id <> p.unique_id)
         ELSE p.property_address END AS property_address)
  FROM property_sales p)"""

FILL_ADDRESSES_SQL = f"WITH {_FILLED} SELECT * FROM filled"

UNFILLED_ADDRESSES_SQL = f"WITH {_FILLED} SELECT * FROM filled WHERE property_address IS NULL"

SPLIT_ADDRESS_SQL = """
SELECT *,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, 1, strpos(property_address, ',') - 1)
       ELSE property_address END AS property_split_address,
  CASE WHEN strpos(property_address, ',') > 0
       THEN substr(property_address, strpos(property_address, ',') + 1) END AS property_split_city
FROM property_sales
"""


def _owner_part_sql(n: int) -> str:
    parts = "string_split(replace(owner_address, ',', '.'), '.')"
    return (f"CASE WHEN len({parts}) <= 4 AND len({parts}) >= {n} THEN "
            f"NULLIF({parts}[len({parts}) - {n - 1}], '') END")


SPLIT_OWNER_SQL = f"""
SELECT *, {_owner_part_sql(3)} AS owner_split_address,
       {_owner_part_sql(2)} AS owner_split_city,
       {_owner_part_sql(1)} AS owner_split_state
FROM property_sales
"""

VACANT_VALUE_COUNTS_SQL = """
SELECT sold_as_vacant, COUNT(sold_as_vacant) AS value_count
FROM property_sales GROUP BY sold_as_vacant
"""

RECODE_VACANT_SQL = """
SELECT * REPLACE (CASE WHEN sold_as_vacant = 'Y' THEN 'Yes'
                       WHEN sold_as_vacant = 'N' THEN 'No'
                       ELSE sold_as_vacant END AS sold_as_vacant)
FROM property_sales
"""

FLAG_DUPLICATES_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (
  PARTITION BY parcel_id, property_address, sale_price, sale_ts, legal_reference
  ORDER BY unique_id) AS INTEGER) AS row_num
FROM property_sales
"""

DEDUPLICATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY parcel_id, property_address, sale_price, sale_ts, legal_reference
    ORDER BY unique_id) AS rn
  FROM property_sales) WHERE rn = 1
"""

DUPLICATE_REPORT_SQL = """
SELECT parcel_id, property_address, sale_price, sale_ts, legal_reference,
       COUNT(*) AS copies, MIN(unique_id) AS kept_unique_id,
       list_sort(list(unique_id))[2:] AS dropped_unique_ids
FROM property_sales
GROUP BY parcel_id, property_address, sale_price, sale_ts, legal_reference
HAVING COUNT(*) > 1
"""

CONFLICTING_ADDRESSES_SQL = """
SELECT parcel_id, COUNT(DISTINCT property_address) AS distinct_addresses,
       MIN(property_address) AS smallest_address, COUNT(*) AS sales
FROM property_sales WHERE parcel_id IS NOT NULL
GROUP BY parcel_id HAVING COUNT(DISTINCT property_address) >= 2
"""

_CLEANED = f"""
{_FILLED},
split AS (
  SELECT *,
    CAST(sale_ts AS DATE) AS sale_date,
    CASE WHEN strpos(property_address, ',') > 0
         THEN substr(property_address, 1, strpos(property_address, ',') - 1)
         ELSE property_address END AS property_split_address,
    CASE WHEN strpos(property_address, ',') > 0
         THEN substr(property_address, strpos(property_address, ',') + 1) END
      AS property_split_city,
    {_owner_part_sql(3)} AS owner_split_address,
    {_owner_part_sql(2)} AS owner_split_city,
    {_owner_part_sql(1)} AS owner_split_state,
    ROW_NUMBER() OVER (
      PARTITION BY parcel_id, property_address, sale_price, sale_ts, legal_reference
      ORDER BY unique_id) AS rn
  FROM filled),
cleaned AS (
  SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
         CASE WHEN sold_as_vacant = 'Y' THEN 'Yes' WHEN sold_as_vacant = 'N' THEN 'No'
              ELSE sold_as_vacant END AS sold_as_vacant,
         owner_name, acreage, land_value, building_value, total_value, year_built,
         bedrooms, full_bath, half_bath, sale_date, property_split_address,
         property_split_city, owner_split_address, owner_split_city, owner_split_state
  FROM split WHERE rn = 1)"""

CLEANED_SQL = f"WITH {_CLEANED} SELECT * FROM cleaned"

SALES_BY_CITY_YEAR_SQL = f"""
WITH {_CLEANED}
SELECT upper(trim(property_split_city)) AS city, CAST(year(sale_date) AS INTEGER) AS sale_year,
       COUNT(*) AS sales, AVG(sale_price) AS avg_price, SUM(sale_price) AS total_price
FROM cleaned GROUP BY 1, 2
"""


SALE_VALUE_RATIO_SQL = f"""
WITH {_CLEANED}
SELECT land_use, CAST(year(sale_date) AS INTEGER) AS sale_year, COUNT(*) AS sales,
       AVG(sale_price / total_value) AS avg_ratio,
       COUNT(CASE WHEN sale_price / total_value < 0.5 THEN 1 END) AS below_low,
       COUNT(CASE WHEN sale_price / total_value > 2.0 THEN 1 END) AS above_high
FROM cleaned WHERE sale_price > 0 AND total_value > 0 GROUP BY 1, 2
"""


# ------------------------------------------------------- jobs (spark, dir)

def _sales(spark, data_dir):
    return Tables(spark, data_dir).property_sales()


def run_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_date(_sales(spark, data_dir))


def run_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_candidates(_sales(spark, data_dir))


def run_fill_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_from_peers(_sales(spark, data_dir))


def run_unfilled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return remaining_nulls(fill_from_peers(_sales(spark, data_dir)))


def run_split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_address(_sales(spark, data_dir))


def run_split_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_owner(_sales(spark, data_dir))


def run_vacant_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_sales(spark, data_dir))


def run_recode_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    return recode_vacant(_sales(spark, data_dir))


def run_flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_duplicates(_sales(spark, data_dir))


def run_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(_sales(spark, data_dir))


def run_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_report(_sales(spark, data_dir))


def run_conflicting_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_addresses(_sales(spark, data_dir))


def run_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_clean(_sales(spark, data_dir))


def run_sales_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_city_year(clean(_sales(spark, data_dir)))


def run_owner_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_parcel_groups(_sales(spark, data_dir))


def run_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_quantiles_approx(_sales(spark, data_dir))


def run_sale_value_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_value_ratio(clean(_sales(spark, data_dir)))
