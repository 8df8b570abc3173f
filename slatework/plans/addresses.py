"""Addresses that differ only in how they are spelled.

Two addresses are compared if they have the same numbers and share one of their
rarer three-character sequences.  Of a text with n sequences, all but a share of
``threshold`` may be missing in a similar one, so it is enough to look at the
n - threshold * n + 1 rarest; common words never bring addresses together.  What is
rare is counted among addresses with the same numbers, since these all share the
sequences inside the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.operators.relational import join_to_written
from slatework.session import ensure_checkpoint_dir
from slatework.sources.tables import Tables


def without_state(address: Column) -> Column:
    """An owner's address without what follows the last of several commas."""
    return F.when(F.regexp_count(address, F.lit(",")) >= 2, F.regexp_replace(address, r",[^,]*\z", "")).otherwise(address)


def plain_spelling(address: Column) -> Column:
    """Lower-case letters and digits, with one space for everything between them."""
    return F.trim(F.regexp_replace(F.lower(address), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def _sequences(text: Column) -> Column:
    """Distinct three-character sequences; none for shorter texts."""
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def rare_parts(texts: DataFrame, threshold: int) -> DataFrame:
    """(text, numbers, parts, rare): each text's sequences, rarest first, and those that a similar text may share."""
    parts = texts.select("text", F.array_join(F.regexp_extract_all("text", F.lit(r"\p{Nd}+"), F.lit(0)), " ").alias("numbers"),
                         F.explode(_sequences(F.col("text"))).alias("part"))
    uses = parts.groupBy("numbers", "part").agg(F.count(F.lit(1)).alias("uses"))
    ranked = (join_to_written(parts, uses, ["numbers", "part"])
              .groupBy("text", "numbers").agg(F.sort_array(F.collect_list(F.struct("uses", "part"))).alias("parts"))
              .select("text", "numbers", F.transform("parts", lambda p: p.part).alias("parts")))
    size = F.size("parts")
    needed = F.expr(f"(size(parts) * {threshold} + 99) div 100").cast("int")
    return ranked.withColumn("rare", F.slice("parts", F.lit(1), size - needed + 1))


def _similar_texts(texts: DataFrame, threshold: int) -> DataFrame:
    """(text, other, similarity) of different texts with equal numbers, each pair once."""
    rare = rare_parts(texts, threshold).checkpoint()
    left, right = (rare.select("numbers", F.explode("rare").alias("part"), *[F.col(c).alias(f"{side}_{c}") for c in (
        "text", "parts", "rare")]) for side in "ab")
    both, one = F.size(F.array_intersect("a_parts", "b_parts")), F.size(F.array_union("a_parts", "b_parts"))
    a, b = F.size("a_parts"), F.size("b_parts")
    return (left.join(right, ["numbers", "part"])
            .where((F.col("a_text") < F.col("b_text")) & (F.least(a, b) * 100 >= F.greatest(a, b) * threshold)
                   # A pair meets at each rare part that it shares; the first one counts.
                   & (F.get(F.array_intersect("a_rare", "b_rare"), F.lit(0)) == F.col("part")))
            .select(F.col("a_text").alias("text"), F.col("b_text").alias("other"), both.alias("both"), one.alias("one"))
            .where(F.col("both") * 100 >= F.col("one") * threshold)
            .select("text", "other", (F.col("both") / F.col("one")).alias("similarity")))


def address_spellings(sales: DataFrame, threshold: int = 70) -> DataFrame:
    """Pairs of addresses with the same numbers that are at least ``threshold`` percent alike.

    Both property and owner addresses count, with the number of sales that carry each,
    so the more frequent spelling of a pair is the usual one.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    carried = F.array_distinct(F.array_compact(F.array("property_address", without_state(F.col("owner_address")))))
    addresses = (sales.select(F.explode(carried).alias("address")).groupBy("address").agg(F.count(F.lit(1)).alias("sales"))
                 .withColumn("text", plain_spelling(F.col("address"))).where("text <> ''").checkpoint())
    texts = addresses.select("text").distinct()
    similar = _similar_texts(texts, threshold).checkpoint()
    pairs = (similar.union(similar.select("other", "text", "similarity"))
             .union(texts.select("text", "text", F.lit(1.0))))
    other = addresses.select(F.col("address").alias("address_b"), F.col("sales").alias("sales_b"), F.col("text").alias("other"))
    return (addresses.join(pairs, "text").join(other, "other").where("address < address_b")
            .select(F.col("address").alias("address_a"), "address_b", "similarity", F.col("sales").alias("sales_a"), "sales_b"))


def run_address_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_spellings(Tables(spark, data_dir).property_sales())


# Compares every two addresses with the same numbers.
ADDRESS_SPELLINGS_SQL = r"""
WITH carried AS (
  SELECT unique_id, property_address AS address FROM property_sales
  UNION
  SELECT unique_id, CASE WHEN length(owner_address) - length(replace(owner_address, ',', '')) >= 2
                         THEN regexp_replace(owner_address, ',[^,]*\z', '') ELSE owner_address END
  FROM property_sales),
plain AS (
  SELECT address, COUNT(*) AS sales,
         trim(regexp_replace(lower(address), '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')) AS text
  FROM carried WHERE address IS NOT NULL GROUP BY address),
parts AS (
  SELECT *, regexp_extract_all(text, '\p{Nd}+') AS numbers,
         list_distinct(list_transform(range(1, length(text) - 1), lambda i: substr(text, i, 3))) AS parts
  FROM plain WHERE text <> ''),
pairs AS (
  SELECT a.address AS address_a, b.address AS address_b, a.sales AS sales_a, b.sales AS sales_b,
         CASE WHEN a.text = b.text THEN 1.0::DOUBLE
              ELSE COALESCE(len(list_intersect(a.parts, b.parts))
                            / NULLIF(len(list_distinct(list_concat(a.parts, b.parts))), 0), 0) END AS similarity
  FROM parts a JOIN parts b ON a.numbers = b.numbers AND a.address < b.address)
SELECT address_a, address_b, similarity, sales_a, sales_b FROM pairs WHERE similarity >= 0.7
"""
