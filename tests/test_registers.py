import pytest

from slatework.plans import addresses, app_words, parcel_register
from slatework.plans.property import clean
from slatework.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (addresses.run_address_spellings, addresses.ADDRESS_SPELLINGS_SQL),
    (parcel_register.run_parcel_register, parcel_register.PARCEL_REGISTER_SQL),
    (app_words.run_description_words, app_words.DESCRIPTION_WORDS_SQL),
], ids=["address_spellings", "parcel_register", "description_words"])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_every_cleaned_sale_is_in_one_of_the_tables(spark, data_root):
    sales = Tables(spark, f"{data_root}/odd").property_sales()
    register = parcel_register.store_register(sales, "tested_register", "tested_unplaced")
    placed = sum(r.sales for r in register.collect())
    assert placed + spark.table("tested_unplaced").count() == clean(sales).count()


def test_equal_numbers_alone_bring_no_addresses_together(spark):
    # Made-up addresses: three with one number, whose words are common elsewhere.
    words = ["oak street", "elm road", "pine way"]
    texts = [(f"12345 {w}",) for w in words] + [(f"{n} {w}",) for n in range(50, 60) for w in words]
    rare = addresses.rare_parts(spark.createDataFrame(texts, "text string"), 70).where("numbers = '12345'").collect()
    parts = [part for row in rare for part in row.rare]
    assert len(rare) == 3 and len(parts) == len(set(parts))


def test_spellings_with_other_numbers_or_words_are_no_pair(spark):
    # Made-up sales: (property address, owner address).
    rows = [("12 Oak  Street, ABA", "12 OAK STREET, ABA, QX"), ("12 Oak Streat, Aba", None), ("13 Oak Street, ABA", None),
            ("12 Elm Road, ABA", None), ("?", "!"), ("7", "7."), ("12 Oak  Street, ABA", "12 Oak  Street, ABA, QX")]
    found = addresses.address_spellings(spark.createDataFrame(rows, "property_address string, owner_address string"))
    assert sorted((r.address_a, r.address_b, round(r.similarity, 2), r.sales_a, r.sales_b) for r in found.collect()) == [
        ("12 OAK STREET, ABA", "12 Oak  Street, ABA", 1.0, 1, 2), ("7", "7.", 1.0, 1, 1)]
