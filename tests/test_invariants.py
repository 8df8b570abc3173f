"""Laws that hold whatever the data: row counts, preserved values, and
results that do not depend on how the work is partitioned."""

import pytest
from pyspark.sql import functions as F

from slatework.plans import epidemic, loyalty, property as prop
from tests.oracle import rows_of


def test_fill_keeps_rows_ids_and_present_addresses(spark, data_root):
    sales = prop.Tables(spark, f"{data_root}/odd").property_sales()
    filled = prop.fill_from_peers(sales)
    assert filled.count() == sales.count()
    assert filled.select("unique_id").distinct().count() == sales.count()
    before = sales.where(F.col("property_address").isNotNull()).select(
        "unique_id", F.col("property_address").alias("was"))
    changed = filled.join(before, "unique_id").where(F.col("property_address") != F.col("was"))
    assert changed.count() == 0


def test_dedup_leaves_no_two_rows_with_equal_keys(spark, data_root):
    sales = prop.Tables(spark, f"{data_root}/odd").property_sales()
    kept = prop.deduplicate(sales)
    keys = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in prop.DUPLICATE_KEYS]
    assert kept.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_cleaning_its_own_output_changes_nothing_further(spark, data_root):
    sales = prop.Tables(spark, f"{data_root}/odd").property_sales()
    once = prop.recode_vacant(prop.deduplicate(prop.fill_from_peers(sales)))
    twice = prop.recode_vacant(prop.deduplicate(prop.fill_from_peers(once)))
    assert sorted(rows_of(once)) == sorted(rows_of(twice))


@pytest.mark.parametrize("run", [
    loyalty.run_ranked_ledger, loyalty.run_favorite_item, loyalty.run_customer_summary,
    epidemic.run_running_vaccinations, epidemic.run_rolling_7day_cases,
    prop.run_deduplicate, prop.run_owner_parcel_groups,
], ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, data_root, run):
    data_dir = f"{data_root}/odd"
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(rows_of(run(spark, data_dir)), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(rows_of(run(spark, data_dir)), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert few == many
