import pytest

from slatework.plans import apps as A
from tests.oracle import assert_same, duck

CASES = [
    (A.run_distinct_ids, A.DISTINCT_IDS_SQL),
    (A.run_missing_values, A.MISSING_VALUES_SQL),
    (A.run_per_genre, A.PER_GENRE_SQL),
    (A.run_rating_summary, A.RATING_SUMMARY_SQL),
    (A.run_rating_by_price, A.RATING_BY_PRICE_SQL),
    (A.run_rating_by_languages, A.RATING_BY_LANGUAGES_SQL),
    (A.run_lowest_genres, A.LOWEST_GENRES_SQL),
    (A.run_rating_by_description, A.RATING_BY_DESCRIPTION_SQL),
    (A.run_best_per_genre, A.BEST_PER_GENRE_SQL),
    (A.run_genre_profile, A.GENRE_PROFILE_SQL),
    (A.run_price_band_ratings, A.PRICE_BAND_RATINGS_SQL),
    (A.run_catalog_master, A.CATALOG_MASTER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(run(spark, data_dir), duck(data_dir), sql)


def test_band_edges(spark):
    df = spark.createDataFrame(
        [(9, 499, 0.0), (10, 500, 0.99), (30, 1000, None), (31, 1001, 1.0),
         (None, None, 2.0)],
        "lang_num int, n int, price double")
    df = df.selectExpr("lang_num", "price",
                       "CASE WHEN n IS NULL THEN NULL ELSE repeat('x', n) END AS app_desc")
    got = df.select(A.language_band().alias("l"), A.description_band().alias("d"),
                    A.price_type().alias("p")).collect()
    assert [r.l for r in got] == ["<10 languages", "10-30 languages", "10-30 languages",
                                  "30+ languages", "30+ languages"]
    assert [r.d for r in got] == ["short", "medium", "medium", "Long", "Long"]
    assert [r.p for r in got] == ["Free", "paid", "Free", "paid", "paid"]


def test_catalog_build_stores_every_shard_row_and_reruns(spark, data_root):
    data_dir = f"{data_root}/odd"
    con = duck(data_dir)
    first = A.run_build_catalog(spark, data_dir)
    assert_same(first, con, A.COMBINED_DESCRIPTIONS_SQL)
    rows_first = first.count()
    again = A.run_build_catalog(spark, data_dir)
    assert again.count() == rows_first
    report = spark.table(A.VALIDATION_TABLE).collect()[0]
    ids = con.sql(A.DISTINCT_IDS_SQL).fetchall()[0]
    missing = con.sql(A.MISSING_VALUES_SQL).fetchall()[0]
    assert (report.catalog_ids, report.description_ids) == ids
    assert (report.catalog_missing, report.description_missing) == missing


def test_approx_distinct_ids_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = A.run_distinct_ids(spark, data_dir).collect()[0]
    approx = A.run_distinct_ids_approx(spark, data_dir).collect()[0]
    assert abs(approx[0] - exact[0]) <= 0.05 * exact[0]
    assert abs(approx[1] - exact[1]) <= 0.05 * exact[1]


def test_a_managed_table_of_the_same_name_is_left_alone(spark):
    from slatework.sources import catalog
    spark.sql("DROP TABLE IF EXISTS user_owned_table")
    spark.range(3).write.saveAsTable("user_owned_table")
    with pytest.raises(ValueError):
        catalog.store_table(spark.range(5), "user_owned_table")
    assert spark.table("user_owned_table").count() == 3
    spark.sql("DROP TABLE user_owned_table")
