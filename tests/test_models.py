import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatework.models import forecast, genre, price, price_index, propensity, regression
from slatework.sources.tables import PROPERTY_SALE_SCHEMA, Tables


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_regression_matches_least_squares(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    rows = regression.rating_training_rows(t.apps(), t.descriptions()).collect()
    x = np.array([[1.0, r.price, r.lang_num, r.desc_chars] for r in rows])
    y = np.array([r.user_rating for r in rows])
    expected, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: (r.coefficient, r.n_rows)
           for r in regression.run_rating_regression(spark, f"{data_root}/{folder}").collect()}
    for term, value in zip(["intercept", "price", "lang_num", "desc_chars"], expected):
        assert got[term][0] == pytest.approx(value, rel=1e-6, abs=1e-9)
        assert got[term][1] == len(rows)


def test_genre_classifier_beats_majority_on_holdout(spark, sf001):
    scored = genre.run_genre_classifier(spark, sf001)
    held = scored.where(F.col("is_holdout") & F.col("prime_genre").isNotNull())
    stats = held.agg(F.avg((F.col("prime_genre") == F.col("predicted_genre")).cast("double"))
                     .alias("acc"), F.count(F.lit(1)).alias("n")).collect()[0]
    majority = (held.groupBy("prime_genre").count().agg(F.max("count")).collect()[0][0]
                / stats.n)
    assert stats.acc >= majority
    assert scored.count() > 0


def test_case_forecast_beats_last_value_over_rolling_origins(spark, data_root):
    reports = Tables(spark, f"{data_root}/sf0.1").case_reports()
    series = forecast.daily_series(reports).where(F.col("new_cases").isNotNull()).cache()
    errors, naive_errors = [], []
    for k in range(12):
        as_of = dt.date(2021, 3, 1) + dt.timedelta(days=56 * k)
        future = series.where((F.col("date") > F.lit(as_of))
                              & (F.col("date") <= F.lit(as_of + dt.timedelta(days=14))))
        future = future.select("location", F.col("date").alias("forecast_date"),
                               F.col("new_cases").alias("y"))
        pred = forecast.case_forecast(reports, as_of=as_of.isoformat())
        errors.append(pred.join(future, ["location", "forecast_date"]).agg(
            F.avg(F.abs(F.col("predicted_new_cases") - F.col("y")))).collect()[0][0])
        naive_errors.append(
            series.where(F.col("date") <= F.lit(as_of)).groupBy("location")
            .agg(F.max_by("new_cases", "date").alias("p")).join(future, "location")
            .agg(F.avg(F.abs(F.col("p") - F.col("y")))).collect()[0][0])
    assert sum(errors) < sum(naive_errors)
    pred = forecast.case_forecast(reports)
    assert pred.groupBy("location").count().where(F.col("count") != 14).count() == 0
    assert pred.where(F.col("predicted_new_cases") < 0).count() == 0


def test_propensity_scores_only_non_members(spark, sf001):
    t = Tables(spark, sf001)
    scores = propensity.member_propensity(t.orders(), t.menu(), t.memberships())
    members = t.memberships().where(F.col("join_date").isNotNull()).select("customer_id")
    assert scores.join(members, "customer_id").count() == 0
    row = scores.agg(F.min("propensity"), F.max("propensity"),
                     F.first("holdout_auc")).collect()[0]
    assert 0.0 <= row[0] <= row[1] <= 1.0


@pytest.mark.parametrize("planted", [False, True])
def test_propensity_finds_a_signal_only_where_there_is_one(spark, planted):
    # Made up: 2,000 customers over a year.  With the signal, those who joined in
    # the last months are the ones who came often; without it, any.
    rng = np.random.default_rng(5)
    end, orders, members = dt.date(2021, 12, 31), [], []
    for i in range(2000):
        visits = int(rng.integers(2, 30))
        orders += [(f"c{i}", end - dt.timedelta(days=int(d)), 1) for d in rng.integers(0, 300, visits)]
        if (visits > 18 and rng.random() < 0.8) if planted else rng.random() < 0.3:
            members.append((f"c{i}", end - dt.timedelta(days=int(rng.integers(0, 80)))))
    scores = propensity.member_propensity(
        spark.createDataFrame(orders, "customer_id string, order_date date, product_id int"),
        spark.createDataFrame([(1, "tea", 3)], "product_id int, product_name string, price int"),
        spark.createDataFrame(members, "customer_id string, join_date date"))
    auc = scores.first().holdout_auc
    assert auc > 0.8 if planted else 0.4 < auc < 0.6


def test_customer_features_hold_each_order_once(spark):
    # Made up: one customer with a repeated line, an item off the menu and an order before the window.
    day = dt.date(2021, 6, 1)
    orders = spark.createDataFrame(
        [("a", day, 1), ("a", day, 1), ("a", day, 2), ("a", day - dt.timedelta(days=9), 1),
         ("a", day - dt.timedelta(days=9), 7), ("a", day - dt.timedelta(days=9), None),
         ("a", day - dt.timedelta(days=400), 2), ("b", day - dt.timedelta(days=400), 2), (None, day, 1)],
        "customer_id string, order_date date, product_id int")
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "tea", 3)], "product_id int, product_name string, price int")
    found = propensity.customer_features(
        orders, menu, spark.createDataFrame([], "customer_id string, join_date date"), day)
    rows = {r.customer_id: [r[c] for c in propensity.PROPENSITY_FEATURES] for r in found.collect()}
    assert rows == {"a": [6.0, 2.0, 3.0, 33.0, 8.25, 9.0, 0.5], "b": [0.0] * 7}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_price_model_is_not_worse_than_mean(spark, sf001):
    scored = price.run_price_model(spark, sf001)
    row = scored.select("holdout_rmse", "baseline_rmse").first()
    assert row.holdout_rmse <= 1.1 * row.baseline_rmse
    assert scored.where(F.col("predicted_price").isNull()).count() == 0


def test_price_model_learns_from_earlier_sales_of_a_parcel(spark):
    # Made up: 400 parcels, each sold five times at about its own price.
    rng = np.random.default_rng(3)
    known = {"land_use": "HOUSE", "acreage": 0.2, "land_value": 1, "building_value": 1, "total_value": 2,
             "year_built": 1990, "bedrooms": 3, "full_bath": 1, "half_bath": 0}
    rows = []
    for parcel in range(400):
        level = float(rng.uniform(1e5, 9e5))
        rows += [{**known, "unique_id": 5 * parcel + i, "parcel_id": f"p{parcel}", "legal_reference": str(i),
                  "sale_ts": dt.datetime(2013 + i, 5, 1), "sale_price": level * float(rng.uniform(0.95, 1.05))}
                 for i in range(5)]
    sales = spark.createDataFrame([tuple(row.get(f.name) for f in PROPERTY_SALE_SCHEMA) for row in rows],
                                  PROPERTY_SALE_SCHEMA)
    errors = price.price_model(sales).first()
    assert errors.holdout_rmse < 0.7 * errors.baseline_rmse


def test_price_index_equals_least_squares_over_all_sales(spark):
    # Sales made up for the test: (parcel, month, price).  Parcel d links two late
    # quarters only to each other; e is sold within one quarter.
    sales = [("a", 1, 100.0), ("a", 5, 130.0), ("a", 6, 110.0), ("b", 2, 300.0), ("b", 8, 250.0),
             ("c", 4, 80.0), ("c", 9, 95.0), ("c", 9, 95.0), ("d", 10, 50.0), ("d", 13, 60.0),
             ("e", 1, 70.0), ("e", 3, 90.0), ("a", 7, 0.0), (None, 1, 5.0), (None, 5, 6.0)]
    rows = [(p, dt.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 9), price) for p, m, price in sales]
    got = sorted(map(tuple, price_index.price_index(spark.createDataFrame(
        rows, "parcel_id string, sale_date date, sale_price double")).collect()))
    counted = [(p, (m - 1) // 3, price) for p, m, price in sales if p and p in "abc" and price]
    x = np.array([[p == q for q in "abc"] + [quarter == q for q in (1, 2)] for p, quarter, _ in counted], float)
    effects, *_ = np.linalg.lstsq(x, np.log([price for *_, price in counted]), rcond=None)
    assert [row[:2] for row in got] == [(dt.date(2020, 1, 1), 2), (dt.date(2020, 4, 1), 3),
                                        (dt.date(2020, 7, 1), 3), (dt.date(2020, 10, 1), 1),
                                        (dt.date(2021, 1, 1), 1)]
    assert [row[2] for row in got[:3]] == pytest.approx([100.0, *(100 * np.exp(effects[3:]))])
    assert [row[2] for row in got[3:]] == [None, None]


def test_price_index_without_repeat_sales_is_empty(spark):
    none = spark.createDataFrame([], "parcel_id string, sale_date date, sale_price double")
    assert price_index.price_index(none).collect() == []
