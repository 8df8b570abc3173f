"""App catalogue analyses: validation, genre statistics and rating bands.

Inputs: ``apps`` (one listing per row; repeated listings all count) and the
description export, delivered as four same-shaped shards that are read as one
relation by position.

Scale notes: descriptions are long texts, so every analysis reduces a
description to what it needs (its id and a length band) before any shuffle;
the text itself never crosses the network.  The largest genre holds about
half the catalogue, so the best apps per genre are found with a grouped
maximum and an equi-join instead of sorting each genre in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.functions.columns import bucket_label
from slatework.operators.relational import best_rows_with_ties, count_if, top_k
from slatework.sources import catalog
from slatework.sources.tables import Tables, read_description_shards

log = logging.getLogger(__name__)

# Band labels, as the catalogue reports them.
PAID, FREE = "paid", "Free"
FEW_LANGUAGES, SOME_LANGUAGES, MANY_LANGUAGES = (
    "<10 languages", "10-30 languages", "30+ languages")
SHORT, MEDIUM, LONG = "short", "medium", "Long"


def _source_ids(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Ids of both sources in one narrow relation, tagged by source."""
    return (apps.select(F.lit("catalog").alias("_src"), "id")
            .unionByName(descriptions.select(F.lit("descriptions").alias("_src"), "id")))


def distinct_ids(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Distinct non-NULL ids in the catalogue and in the descriptions."""
    ids = _source_ids(apps, descriptions)
    return ids.agg(
        F.count_distinct(F.when(F.col("_src") == "catalog", F.col("id"))).alias("catalog_ids"),
        F.count_distinct(F.when(F.col("_src") == "descriptions", F.col("id")))
        .alias("description_ids"))


def distinct_ids_approx(apps: DataFrame, descriptions: DataFrame,
                        rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of the two distinct id counts."""
    ids = _source_ids(apps, descriptions)
    return ids.agg(
        F.approx_count_distinct(F.when(F.col("_src") == "catalog", F.col("id")), rsd)
        .alias("approx_catalog_ids"),
        F.approx_count_distinct(F.when(F.col("_src") == "descriptions", F.col("id")), rsd)
        .alias("approx_description_ids"))


def missing_values(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Catalogue rows lacking name, rating or genre; descriptions lacking text."""
    flags = (apps.select(
        F.lit("catalog").alias("_src"),
        (F.col("track_name").isNull() | F.col("user_rating").isNull()
         | F.col("prime_genre").isNull()).alias("_missing"))
        .unionByName(descriptions.select(
            F.lit("descriptions").alias("_src"),
            F.col("app_desc").isNull().alias("_missing"))))
    return flags.agg(
        count_if((F.col("_src") == "catalog") & F.col("_missing")).cast("long")
        .alias("catalog_missing"),
        count_if((F.col("_src") == "descriptions") & F.col("_missing")).cast("long")
        .alias("description_missing"))


def per_genre(apps: DataFrame) -> DataFrame:
    """Apps per genre, largest first (ties by genre)."""
    return (apps.groupBy("prime_genre").agg(F.count(F.lit(1)).alias("app_count"))
            .orderBy(F.col("app_count").desc(), F.col("prime_genre").asc()))


def rating_summary(apps: DataFrame) -> DataFrame:
    """Lowest, highest and mean rating over all listings."""
    return apps.agg(F.min("user_rating").alias("min_rating"),
                    F.max("user_rating").alias("max_rating"),
                    F.avg("user_rating").alias("avg_rating"))


def price_type(price="price"):
    """'paid' above 0, otherwise (0 or unknown) 'Free'."""
    return bucket_label(F.col(price), [(F.col(price) > 0, PAID)], FREE)


def language_band(lang_num="lang_num", lo: int = 10, hi: int = 30):
    """Fewer than ``lo``, ``lo``..``hi`` inclusive, else (or unknown) many."""
    c = F.col(lang_num)
    return bucket_label(c, [(c < lo, FEW_LANGUAGES),
                            (c.between(lo, hi), SOME_LANGUAGES)], MANY_LANGUAGES)


def description_band(app_desc="app_desc", lo: int = 500, hi: int = 1000):
    """Below ``lo`` characters short, ``lo``..``hi`` medium, else (or NULL) Long."""
    n = F.length(F.col(app_desc))
    return bucket_label(n, [(n < lo, SHORT), (n.between(lo, hi), MEDIUM)], LONG)


def _mean_rating_by(df: DataFrame, band, name: str) -> DataFrame:
    return (df.groupBy(band.alias(name))
            .agg(F.avg("user_rating").alias("avg_rating"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col(name)))


def rating_by_price(apps: DataFrame) -> DataFrame:
    """Mean rating of paid and free apps, best first."""
    return _mean_rating_by(apps, price_type(), "app_type")


def rating_by_languages(apps: DataFrame, lo: int = 10, hi: int = 30) -> DataFrame:
    """Mean rating per language band, best first."""
    return _mean_rating_by(apps, language_band(lo=lo, hi=hi), "lang_group")


def lowest_genres(apps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genres with the lowest mean rating (NULL means first)."""
    means = apps.groupBy("prime_genre").agg(F.avg("user_rating").alias("avg_rating"))
    return top_k(means, [F.col("avg_rating").asc_nulls_first(),
                         F.col("prime_genre").asc_nulls_first()], k)


def rating_by_description(apps: DataFrame, descriptions: DataFrame,
                          lo: int = 500, hi: int = 1000) -> DataFrame:
    """Mean rating per description length band over (app, description) pairs.

    Both sides are reduced before the join: listings to (id, rating sum,
    rated count) and descriptions to (id, band, rows), so only one row per
    id (and band) is shuffled and repeated ids on either side cost nothing
    extra.  Each pair's weight is the product of the two row counts, which
    gives exactly the mean over all pairs.
    """
    ratings = apps.groupBy("id").agg(F.sum("user_rating").alias("_sum"),
                                     F.count("user_rating").alias("_rated"))
    bands = (descriptions.groupBy("id", description_band(lo=lo, hi=hi).alias("desc_length"))
             .agg(F.count(F.lit(1)).alias("_rows")))
    pairs = ratings.join(bands, on="id", how="inner")
    mean = F.try_divide(F.sum(F.col("_sum") * F.col("_rows")),
                        F.sum(F.col("_rated") * F.col("_rows")).cast("double"))
    return (pairs.groupBy("desc_length").agg(mean.alias("avg_rating"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("desc_length")))


def best_per_genre(apps: DataFrame) -> DataFrame:
    """Every listing tied for best in its genre by rating, then rating count."""
    best = best_rows_with_ties(
        apps.select("prime_genre", "track_name", "user_rating", "rating_count_tot"),
        ["prime_genre"], ["user_rating", "rating_count_tot"])
    return best.select("prime_genre", "track_name", "user_rating")


def genre_profile(apps: DataFrame) -> DataFrame:
    """Size, paid count and means per genre."""
    return apps.groupBy("prime_genre").agg(
        F.count(F.lit(1)).alias("app_count"),
        count_if(F.col("price") > 0).cast("long").alias("paid_count"),
        F.avg("user_rating").alias("avg_rating"),
        F.avg("price").alias("avg_price"),
        F.avg("lang_num").alias("avg_lang_num"),
        F.max("rating_count_tot").alias("max_rating_count"))


def price_band(price="price"):
    """'Free' (0 or unknown), 'under 1', '1-5' (inclusive) or 'over 5'."""
    c = F.col(price)
    return bucket_label(c, [(c.isNull() | (c <= 0), FREE), (c < 1, "under 1"),
                            (c <= 5, "1-5")], "over 5")


def price_band_ratings(apps: DataFrame) -> DataFrame:
    """Listings and mean rating per genre and price band."""
    return (apps.groupBy("prime_genre", price_band().alias("price_band"))
            .agg(F.count(F.lit(1)).alias("app_count"),
                 F.avg("user_rating").alias("avg_rating")))


# ------------------------------------------------------- stored catalogue

COMBINED_DESCRIPTIONS_TABLE = "app_descriptions_combined"
VALIDATION_TABLE = "app_catalog_validation"


def catalog_validation(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The validation counts in one row: distinct ids and missing values."""
    flags = (apps.select(
        F.lit("catalog").alias("_src"), "id",
        (F.col("track_name").isNull() | F.col("user_rating").isNull()
         | F.col("prime_genre").isNull()).alias("_missing"))
        .unionByName(descriptions.select(
            F.lit("descriptions").alias("_src"), "id",
            F.col("app_desc").isNull().alias("_missing"))))
    cat = F.col("_src") == "catalog"
    return flags.agg(
        F.count_distinct(F.when(cat, F.col("id"))).alias("catalog_ids"),
        F.count_distinct(F.when(~cat, F.col("id"))).alias("description_ids"),
        count_if(cat & F.col("_missing")).cast("long").alias("catalog_missing"),
        count_if(~cat & F.col("_missing")).cast("long").alias("description_missing"))


def build_catalog(spark: SparkSession, data_dir: str,
                  table: str = COMBINED_DESCRIPTIONS_TABLE,
                  validation_table: str = VALIDATION_TABLE) -> DataFrame:
    """Store the four shards as one table and record the validation counts.

    The shards are read with their declared schema and concatenated by
    position, every row kept unchanged.  Running the job again replaces both
    tables.  Returns the stored combined table.
    """
    shards = read_description_shards(spark, data_dir)
    stored = catalog.store_table(shards, table)
    apps = Tables(spark, data_dir).apps()
    report = catalog.store_table(catalog_validation(apps, stored), validation_table)
    for row in report.collect():
        log.info("app catalogue validation: %s", row.asDict())
    return stored


# ------------------------------------------------------- reference SQL

_SHARDS = """
descriptions AS (
  SELECT * FROM app_descriptions_1 UNION ALL SELECT * FROM app_descriptions_2
  UNION ALL SELECT * FROM app_descriptions_3 UNION ALL SELECT * FROM app_descriptions_4)"""

DISTINCT_IDS_SQL = f"""
WITH {_SHARDS}
SELECT (SELECT COUNT(DISTINCT id) FROM apps) AS catalog_ids,
       (SELECT COUNT(DISTINCT id) FROM descriptions) AS description_ids
"""

MISSING_VALUES_SQL = f"""
WITH {_SHARDS}
SELECT (SELECT COUNT(*) FROM apps WHERE track_name IS NULL OR user_rating IS NULL
          OR prime_genre IS NULL) AS catalog_missing,
       (SELECT COUNT(*) FROM descriptions WHERE app_desc IS NULL) AS description_missing
"""

PER_GENRE_SQL = """
SELECT prime_genre, COUNT(*) AS app_count FROM apps
GROUP BY prime_genre ORDER BY app_count DESC, prime_genre NULLS FIRST
"""

CATALOG_MASTER_SQL = """
WITH best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY rating_count_tot DESC NULLS LAST,
    user_rating DESC NULLS LAST, price DESC NULLS LAST, lang_num DESC NULLS LAST,
    prime_genre DESC NULLS LAST, track_name DESC NULLS LAST) AS k, COUNT(*) OVER (PARTITION BY id) AS listings
  FROM apps),
texts AS (
  SELECT id, app_desc FROM app_descriptions_1 UNION ALL SELECT id, app_desc FROM app_descriptions_2
  UNION ALL SELECT id, app_desc FROM app_descriptions_3 UNION ALL SELECT id, app_desc FROM app_descriptions_4),
longest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY app_desc IS NULL, length(app_desc) DESC, app_desc) AS k,
         COUNT(*) OVER (PARTITION BY id) AS descriptions
  FROM texts)
SELECT b.id, track_name, price, user_rating, rating_count_tot, prime_genre, lang_num, app_desc, listings,
       COALESCE(descriptions, 0) AS descriptions
FROM best b LEFT JOIN longest d ON b.id = d.id AND d.k = 1 WHERE b.k = 1
"""

RATING_SUMMARY_SQL = """
SELECT MIN(user_rating) AS min_rating, MAX(user_rating) AS max_rating,
       AVG(user_rating) AS avg_rating FROM apps
"""

RATING_BY_PRICE_SQL = """
SELECT CASE WHEN price > 0 THEN 'paid' ELSE 'Free' END AS app_type,
       AVG(user_rating) AS avg_rating
FROM apps GROUP BY 1 ORDER BY avg_rating DESC
"""

RATING_BY_LANGUAGES_SQL = """
SELECT CASE WHEN lang_num < 10 THEN '<10 languages'
            WHEN lang_num BETWEEN 10 AND 30 THEN '10-30 languages'
            ELSE '30+ languages' END AS lang_group,
       AVG(user_rating) AS avg_rating
FROM apps GROUP BY 1 ORDER BY avg_rating DESC
"""

LOWEST_GENRES_SQL = """
SELECT prime_genre, AVG(user_rating) AS avg_rating FROM apps
GROUP BY prime_genre
ORDER BY avg_rating ASC NULLS FIRST, prime_genre ASC NULLS FIRST
LIMIT 10
"""

RATING_BY_DESCRIPTION_SQL = f"""
WITH {_SHARDS}
SELECT CASE WHEN length(d.app_desc) < 500 THEN 'short'
            WHEN length(d.app_desc) BETWEEN 500 AND 1000 THEN 'medium'
            ELSE 'Long' END AS desc_length,
       AVG(a.user_rating) AS avg_rating
FROM apps a JOIN descriptions d ON a.id = d.id
GROUP BY 1 ORDER BY avg_rating DESC
"""

BEST_PER_GENRE_SQL = """
SELECT prime_genre, track_name, user_rating FROM (
  SELECT prime_genre, track_name, user_rating,
         RANK() OVER (PARTITION BY prime_genre
                      ORDER BY user_rating DESC NULLS LAST,
                               rating_count_tot DESC NULLS LAST) AS r
  FROM apps) WHERE r = 1
"""

GENRE_PROFILE_SQL = """
SELECT prime_genre, COUNT(*) AS app_count,
       COUNT(CASE WHEN price > 0 THEN 1 END) AS paid_count,
       AVG(user_rating) AS avg_rating, AVG(price) AS avg_price,
       AVG(lang_num) AS avg_lang_num, MAX(rating_count_tot) AS max_rating_count
FROM apps GROUP BY prime_genre
"""

PRICE_BAND_RATINGS_SQL = """
SELECT prime_genre,
       CASE WHEN price IS NULL OR price <= 0 THEN 'Free' WHEN price < 1 THEN 'under 1'
            WHEN price <= 5 THEN '1-5' ELSE 'over 5' END AS price_band,
       COUNT(*) AS app_count, AVG(user_rating) AS avg_rating
FROM apps GROUP BY 1, 2
"""

COMBINED_DESCRIPTIONS_SQL = f"""
WITH {_SHARDS}
SELECT id, track_name, size_bytes, app_desc FROM descriptions
"""


# ------------------------------------------------------- jobs (spark, dir)

def run_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return distinct_ids(t.apps(), t.descriptions())


def run_distinct_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return distinct_ids_approx(t.apps(), t.descriptions())


def run_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return missing_values(t.apps(), t.descriptions())


def run_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_genre(Tables(spark, data_dir).apps())


def run_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_summary(Tables(spark, data_dir).apps())


def run_rating_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_by_price(Tables(spark, data_dir).apps())


def run_rating_by_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_by_languages(Tables(spark, data_dir).apps())


def run_lowest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowest_genres(Tables(spark, data_dir).apps())


def run_rating_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rating_by_description(t.apps(), t.descriptions())


def run_best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_per_genre(Tables(spark, data_dir).apps())


def run_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_profile(Tables(spark, data_dir).apps())


MASTER_TABLE = "app_catalog_master"
UNLISTED_TABLE = "app_descriptions_unlisted"
LISTING_ORDER = ["rating_count_tot", "user_rating", "price", "lang_num", "prime_genre", "track_name"]


def catalog_master(apps: DataFrame, descriptions: DataFrame) -> DataFrame:
    """One row per app: its most rated listing and its longest description."""
    listed = apps.groupBy("id").agg(F.max(F.struct(*LISTING_ORDER)).alias("best"),
                                    F.count(F.lit(1)).alias("listings"))
    text = F.when(F.col("app_desc").isNotNull(),
                  F.struct((-F.length("app_desc")).alias("shortness"), "app_desc"))
    described = descriptions.groupBy("id").agg(F.min(text).alias("longest"),
                                               F.count(F.lit(1)).alias("descriptions"))
    return listed.join(described, "id", "left").select(
        "id", "best.track_name", "best.price", "best.user_rating", "best.rating_count_tot",
        "best.prime_genre", "best.lang_num", "longest.app_desc", "listings",
        F.coalesce("descriptions", F.lit(0)).alias("descriptions"))


def run_catalog_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the master table, and apart from it the descriptions of unlisted apps."""
    t = Tables(spark, data_dir)
    unlisted = t.descriptions().join(t.apps().select("id").distinct(), "id", "left_anti")
    catalog.store_table(unlisted.select(*t.descriptions().columns), UNLISTED_TABLE)
    return catalog.store_table(catalog_master(t.apps(), t.descriptions()), MASTER_TABLE)


def run_build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_catalog(spark, data_dir)


def run_price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_band_ratings(Tables(spark, data_dir).apps())
