import pytest
from pyspark.sql import functions as F

from slatework.functions.columns import owner_address_parts, split_first
from slatework.plans import property as P
from tests.oracle import assert_same, duck

CASES = [
    (P.run_sale_date, P.SALE_DATE_SQL),
    (P.run_fill_candidates, P.FILL_CANDIDATES_SQL),
    (P.run_fill_addresses, P.FILL_ADDRESSES_SQL),
    (P.run_unfilled_addresses, P.UNFILLED_ADDRESSES_SQL),
    (P.run_split_address, P.SPLIT_ADDRESS_SQL),
    (P.run_split_owner, P.SPLIT_OWNER_SQL),
    (P.run_vacant_value_counts, P.VACANT_VALUE_COUNTS_SQL),
    (P.run_recode_vacant, P.RECODE_VACANT_SQL),
    (P.run_flag_duplicates, P.FLAG_DUPLICATES_SQL),
    (P.run_deduplicate, P.DEDUPLICATE_SQL),
    (P.run_duplicate_report, P.DUPLICATE_REPORT_SQL),
    (P.run_conflicting_addresses, P.CONFLICTING_ADDRESSES_SQL),
    (P.run_clean, P.CLEANED_SQL),
    (P.run_sales_by_city_year, P.SALES_BY_CITY_YEAR_SQL),
    (P.run_sale_value_ratio, P.SALE_VALUE_RATIO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("text,expected", [
    ("a, b, c", ("a", " b, c")), ("solo", ("solo", None)), (None, (None, None))])
def test_split_first_comma(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    assert tuple(df.select(*split_first("a")).collect()[0]) == expected


@pytest.mark.parametrize("text,expected", [
    ("a, b, c", ("a", " b", " c")), ("b, c", (None, "b", " c")),
    ("x. a, b, c", (" a", " b", " c")), ("a,,c", ("a", None, "c")),
    ("1,2,3,4,5", (None, None, None)), ("ST. ANN RD, X, QX", (" ANN RD", " X", " QX")),
    (None, (None, None, None))])
def test_owner_parts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    assert tuple(df.select(*owner_address_parts("a")).collect()[0]) == expected


def _sales(spark, rows):
    return spark.createDataFrame(
        rows, "unique_id long, parcel_id string, property_address string")


def test_fill_takes_smallest_and_skips_null_parcel(spark):
    df = _sales(spark, [(1, "p", None), (2, "p", "b"), (3, "p", "a"),
                        (4, None, None), (5, None, "a")])
    got = dict((r.unique_id, r.property_address)
               for r in P.fill_from_peers(df).collect())
    assert got == {1: "a", 2: "b", 3: "a", 4: None, 5: "a"}


def test_fill_recode_dedup_are_idempotent(spark, data_root):
    df = P.run_sale_date(spark, f"{data_root}/odd").drop("sale_date")
    for step in (P.fill_from_peers, P.recode_vacant, P.deduplicate):
        once = step(df)
        twice = step(once)
        assert sorted(once.collect()) == sorted(twice.collect())


def test_dedup_keeps_lowest_id_with_null_key(spark):
    df = spark.createDataFrame(
        [(7, None, "x", 1.0, None, "L"), (3, None, "x", 1.0, None, "L")],
        "unique_id long, parcel_id string, property_address string, sale_price double, "
        "sale_ts timestamp_ntz, legal_reference string")
    assert [r.unique_id for r in P.deduplicate(df).collect()] == [3]


def _brute_force_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_owner = {}
    for parcel, owner in pairs:
        if parcel is None:
            continue
        parent.setdefault(parcel, parcel)
        if owner is not None:
            by_owner.setdefault(owner, []).append(parcel)
    for parcels in by_owner.values():
        for p in parcels[1:]:
            a, b = find(parcels[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    out = {}
    for members in groups.values():
        for p in members:
            out[p] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_owner_groups_match_brute_force(spark, data_root, folder):
    df = P.Tables(spark, f"{data_root}/{folder}").property_sales()
    pairs = [(r.parcel_id, r.owner_address)
             for r in df.select("parcel_id", "owner_address").collect()]
    expected = _brute_force_components(pairs)
    got = {r.parcel_id: (r.group_id, r.group_size)
           for r in P.owner_parcel_groups(df).collect()}
    assert got == expected


def test_owner_groups_follow_long_chains(spark):
    # A chain p00 - p01 - ... - p29 linked pairwise through shared owners.
    rows = []
    for i in range(30):
        rows.append((f"p{i:02d}", f"o{i}"))
        rows.append((f"p{i:02d}", f"o{i + 1}"))
    rows.append(("q", None))
    df = spark.createDataFrame(rows, "parcel_id string, owner_address string")
    got = {r.parcel_id: (r.group_id, r.group_size)
           for r in P.owner_parcel_groups(df).collect()}
    assert got["p29"] == ("p00", 30) and got["q"] == ("q", 1)


def test_price_quantiles_within_rank_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    df = P.Tables(spark, data_dir).property_sales()
    prices = {}
    for r in df.select("tax_district", "sale_price").collect():
        if r.sale_price is not None:
            prices.setdefault(r.tax_district, []).append(r.sale_price)
    for r in P.run_price_quantiles_approx(spark, data_dir).collect():
        values = sorted(prices[r.tax_district])
        n = len(values)
        assert r.sales == n
        for q, got in ((0.5, r.median_price), (0.9, r.p90_price)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_numbering_splits_large_groups_exactly(spark):
    from slatework.operators.relational import number_rows
    # One group of 500 copies, one of 3 with a NULL key, and singletons.
    rows = ([(i, "p", "a") for i in range(1000, 1500)]
            + [(7, None, "b"), (3, None, "b"), (5, None, "b")]
            + [(i, f"q{i}", None) for i in range(100, 120)])
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, property_address string")
    got = {r.unique_id: r.row_num for r in number_rows(
        df, ["parcel_id", "property_address"], "unique_id", width=64).collect()}
    assert all(got[1000 + i] == i + 1 for i in range(500))
    assert (got[3], got[5], got[7]) == (1, 2, 3)
    assert all(got[i] == 1 for i in range(100, 120))


def test_numbering_in_ranges_matches_reference_on_real_copies(spark, data_root):
    from slatework.operators.relational import number_rows
    data_dir = f"{data_root}/odd"
    sales = P.Tables(spark, data_dir).property_sales()
    numbered = number_rows(sales, P.DUPLICATE_KEYS, "unique_id", width=7)
    assert_same(numbered, duck(data_dir), P.FLAG_DUPLICATES_SQL)
