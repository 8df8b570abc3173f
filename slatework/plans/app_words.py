"""Which words in descriptions go with higher or lower ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.plans.apps import CATALOG_MASTER_SQL, catalog_master
from slatework.session import written
from slatework.sources.tables import Tables


def description_words(master: DataFrame) -> DataFrame:
    """Per word the apps that use it, their mean rating and its distance from the other apps'.

    Words are runs of letters, marks and digits in lower case, and an app counts once for each.
    """
    rated = written(master.where(F.col("app_desc").isNotNull() & F.col("user_rating").isNotNull()).select(
        F.col("user_rating").alias("rating"), F.array_distinct(F.transform(
            F.regexp_extract_all("app_desc", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)).alias("words")), "app_words")
    all_apps, all_ratings = rated.agg(F.count(F.lit(1)), F.sum("rating")).first()
    words = (rated.select("rating", F.explode("words").alias("word")).groupBy("word")
             .agg(F.count(F.lit(1)).alias("apps"), F.avg("rating").alias("avg_rating"), F.sum("rating").alias("ratings")))
    others = F.try_divide(F.lit(all_ratings) - F.col("ratings"), F.lit(all_apps) - F.col("apps"))
    return words.select("word", "apps", "avg_rating", (F.col("avg_rating") - others).alias("rating_gap"))


def run_description_words(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return description_words(catalog_master(tables.apps(), tables.descriptions()))


DESCRIPTION_WORDS_SQL = rf"""
WITH rated AS (SELECT id, user_rating, app_desc FROM ({CATALOG_MASTER_SQL})
               WHERE app_desc IS NOT NULL AND user_rating IS NOT NULL),
used AS (SELECT DISTINCT id, user_rating, lower(unnest(regexp_extract_all(app_desc, '[\p{{L}}\p{{M}}\p{{Nd}}]+'))) AS word
         FROM rated),
words AS (SELECT word, COUNT(*) AS apps, AVG(user_rating) AS avg_rating, SUM(user_rating) AS ratings
          FROM used GROUP BY word)
SELECT word, apps, avg_rating,
       avg_rating - ((SELECT SUM(user_rating) FROM rated) - ratings)
                    / NULLIF((SELECT COUNT(*) FROM rated) - apps, 0) AS rating_gap
FROM words
"""
