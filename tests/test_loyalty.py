import datetime as dt

import pytest

from slatework.plans import loyalty as L
from tests.oracle import assert_same, duck

CASES = [
    (L.run_total_spend, L.TOTAL_SPEND_SQL),
    (L.run_visit_days, L.VISIT_DAYS_SQL),
    (L.run_first_items, L.FIRST_ITEMS_SQL),
    (L.run_best_seller, L.BEST_SELLER_SQL),
    (L.run_favorite_item, L.FAVORITE_ITEM_SQL),
    (L.run_first_after_joining, L.FIRST_AFTER_JOINING_SQL),
    (L.run_last_before_joining, L.LAST_BEFORE_JOINING_SQL),
    (L.run_spend_before_joining, L.SPEND_BEFORE_JOINING_SQL),
    (L.run_points, L.POINTS_SQL),
    (L.run_promo_points, L.PROMO_POINTS_SQL),
    (L.run_member_ledger, L.MEMBER_LEDGER_SQL),
    (L.run_ranked_ledger, L.RANKED_LEDGER_SQL),
    (L.run_customer_summary, L.CUSTOMER_SUMMARY_SQL),
    (L.run_monthly_revenue, L.MONTHLY_REVENUE_SQL),
    (L.run_late_uploads, L.LATE_UPLOADS_SQL),
    (L.run_basket_pairs, L.BASKET_PAIRS_SQL),
    (L.run_member_retention, L.MEMBER_RETENTION_SQL),
    (L.run_joining_effect, L.JOINING_EFFECT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


# A restaurant sample made up for the test: one member who joins in December,
# one in January, and a guest who never does.
SAMPLE_SALES = [
    ("Ines", "2020-12-11", 7), ("Ines", "2020-12-11", 9), ("Ines", "2020-12-18", 9),
    ("Ines", "2020-12-18", 9), ("Ines", "2020-12-20", 8), ("Ines", "2020-12-27", 7),
    ("Ines", "2020-12-28", 7),
    ("Olaf", "2020-12-15", 8), ("Olaf", "2021-01-30", 9), ("Olaf", "2021-02-03", 8),
    ("Petra", "2021-01-02", 8), ("Petra", "2021-01-04", 7), ("Petra", "2021-01-04", 8),
    ("Petra", "2021-01-08", 9),
]


@pytest.fixture()
def sample(spark):
    d = dt.date.fromisoformat
    orders = spark.createDataFrame(
        [(c, d(day), p) for c, day, p in SAMPLE_SALES],
        "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame(
        [(7, "udon", 9), (8, "sushi", 14), (9, "gyoza", 6)],
        "product_id int, product_name string, price int")
    members = spark.createDataFrame(
        [("Ines", d("2020-12-20")), ("Petra", d("2021-01-05"))],
        "customer_id string, join_date date")
    return orders, menu, members


def _dict(df):
    return {r[0]: tuple(r[1:]) if len(r) > 2 else r[1] for r in df.collect()}


def test_sample_answers(sample):
    orders, menu, members = sample
    assert _dict(L.total_spend(orders, menu)) == {"Ines": 59, "Olaf": 34, "Petra": 43}
    assert _dict(L.visit_days(orders)) == {"Ines": 5, "Olaf": 3, "Petra": 3}
    assert sorted(map(tuple, L.first_items(orders, menu).collect())) == [
        ("Ines", "gyoza"), ("Ines", "udon"), ("Olaf", "sushi"), ("Petra", "sushi")]
    # Gyoza and sushi were both bought five times; the name decides.
    assert [tuple(r) for r in L.best_seller(orders, menu).collect()] == [("gyoza", 5)]
    assert [tuple(r) for r in L.basket_pairs(orders, menu).collect()] == [
        ("gyoza", "udon", 1), ("sushi", "udon", 1)]
    assert _dict(L.favorite_item(orders, menu)) == {
        "Ines": ("gyoza", 3), "Olaf": ("sushi", 2), "Petra": ("sushi", 2)}
    assert _dict(L.first_after_joining(orders, menu, members)) == {
        "Ines": "sushi", "Petra": "gyoza"}
    assert sorted(map(tuple, L.last_before_joining(orders, menu, members).collect())) == [
        ("Ines", "gyoza"), ("Ines", "gyoza"), ("Petra", "sushi"), ("Petra", "udon")]
    assert _dict(L.spend_before_joining(orders, menu, members)) == {
        "Ines": (4, 27), "Petra": (3, 37)}
    assert _dict(L.points(orders, menu)) == {"Ines": 730, "Olaf": 620, "Petra": 710}
    assert _dict(L.promo_points(orders, menu, members)) == {
        "Ines": 820, "Olaf": 340, "Petra": 770}
    assert _dict(L.promo_points(orders, menu, members, last_bonus_day=6))["Ines"] == 730


def test_sample_ledger_flags_and_ranks(sample):
    orders, menu, members = sample
    by_customer = {}
    for r in L.ranked_ledger(orders, menu, members).collect():
        by_customer.setdefault(r.customer_id, []).append((r.order_date, r.member, r.ranking))
    marks = {c: [(m, k) for _, m, k in sorted(v, key=lambda x: x[0])] for c, v in by_customer.items()}
    assert marks == {"Ines": [("N", None)] * 4 + [("Y", 1), ("Y", 2), ("Y", 3)],
                     "Olaf": [("N", None)] * 3, "Petra": [("N", None)] * 3 + [("Y", 1)]}


def test_null_customer_forms_one_group(spark):
    orders = spark.createDataFrame(
        [(None, dt.date(2021, 1, 1), 1), (None, dt.date(2021, 1, 2), 1),
         ("a", dt.date(2021, 1, 1), 9)],
        "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([(1, "sushi", None)],
                                 "product_id int, product_name string, price int")
    got = L.total_spend(orders, menu).collect()
    # NULL prices add nothing, so the sum is NULL; the unmatched order drops.
    assert [tuple(r) for r in got] == [(None, None)]
    assert L.visit_days(orders).count() == 2


def test_approx_distinct_customers_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duck(data_dir)
    exact = dict(con.sql(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(DISTINCT customer_id) "
        "FROM diner_orders GROUP BY 1").fetchall())
    got = {r.month: r.approx_customers
           for r in L.run_distinct_customers_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_plans_have_no_python_udf(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    for run, _ in CASES:
        plan = run(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_validate_orders_and_clean_rows(spark, data_root):
    data_dir = f"{data_root}/odd"
    con = duck(data_dir)
    bad = L.run_validate_orders(spark, data_dir)
    assert_same(bad, con, L.ORDER_FAULTS_SQL)
    good = spark.table(L.ORDERS_CLEAN_TABLE)
    total = con.sql("SELECT COUNT(*) FROM diner_orders").fetchall()[0][0]
    assert good.count() + bad.count() == total


def test_load_tables_keeps_every_row(spark, data_root):
    data_dir = f"{data_root}/odd"
    con = duck(data_dir)
    loaded = L.run_load_tables(spark, data_dir)
    assert_same(loaded, con, L.LOADED_ORDERS_SQL)
    assert_same(spark.table("restaurant.menu"), con, "SELECT * FROM menu_items")
    assert_same(spark.table("restaurant.members"), con, "SELECT * FROM memberships")
    again = L.run_load_tables(spark, data_dir)
    assert again.count() == con.sql("SELECT COUNT(*) FROM diner_orders").fetchall()[0][0]


def test_bonus_needs_exact_name_and_bonuses_do_not_stack(spark):
    d = dt.date
    orders = spark.createDataFrame(
        [("m", d(2021, 1, 2), 1), ("m", d(2021, 1, 2), 2), ("m", d(2021, 1, 20), 3),
         ("x", d(2021, 1, 2), 1), ("x", d(2021, 2, 2), 1)],
        "customer_id string, order_date date, product_id int")
    # Near-variants of the bonus item earn the normal rate.
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "Sushi", 10), (3, "sushi ", 10)],
                                 "product_id int, product_name string, price int")
    members = spark.createDataFrame([("m", d(2021, 1, 1)), ("m", None)],
                                    "customer_id string, join_date date")
    assert _dict(L.points(orders, menu)) == {"m": 200 + 100 + 100, "x": 400}
    # In the first week everything earns the bonus once; after it only exact
    # 'sushi' does; the non-member scores too; February is past the cutoff.
    assert _dict(L.promo_points(orders, menu, members)) == {"m": 200 + 200 + 100, "x": 200}


def test_joining_effect_counts_whole_weeks_only(sample):
    got = sorted(map(tuple, L.joining_effect(*sample).collect()), key=lambda row: row[0])
    assert got == [(-3, 1, 0, 0, None), (-2, 1, 0, 0, None), (-1, 2, 2, 5, 49), (0, 2, 2, 2, 20),
                   (1, 2, 1, 2, 18), (2, 2, 0, 0, None), (3, 2, 0, 0, None), (4, 1, 0, 0, None),
                   (5, 1, 0, 0, None)]


def test_retention_is_unknown_after_the_last_order(sample):
    orders, _, members = sample
    got = sorted(map(tuple, L.member_retention(orders, members).collect()))
    assert got == [(dt.date(2020, 12, 1), 1, 0, 0, None), (dt.date(2021, 1, 1), 1, 0, None, None)]
