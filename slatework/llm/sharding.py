"""Writing a corpus as shuffled shards by a two-pass external shuffle.

First pass: a seeded hash scatters the records over buckets small enough for
memory.  Second pass: each bucket is shuffled (Fisher-Yates) and its records
are dealt to the shards in turn, starting where the bucket before left off.  The
buckets one after another are then a random order of the whole corpus, and
every shard gets the same number of records, give or take one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20


def shuffled_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = 24, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every record as ``row`` with its ``shard`` and its ``slot`` there.

    Shards have at most one record more than others; slots count from 0
    without gaps.  NULL ids and texts, and repeated rows, are records like any
    other.  An empty table gives no rows.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    bucket = F.pmod(key, F.lit(max(1, -(-size // bucket_bytes))))
    counts = docs.select(bucket.alias("bucket")).groupBy("bucket").count()
    earlier = W.orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    # Sorted first, so that a task that runs again shuffles the same way.
    records = F.sort_array(F.collect_list(F.struct(key.alias("key"), F.struct(*docs.columns).alias("row"))))
    shuffled = (docs.groupBy(bucket.alias("bucket")).agg(records.alias("records"))
                .join(offsets, "bucket")
                .select("offset", F.posexplode(F.shuffle("records", seed)).alias("at", "record")))
    place = F.col("offset") + F.col("at")
    return shuffled.select("record.row", (place % shards).cast("int").alias("shard"),
                           F.floor(place / shards).alias("slot"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` to ``path``, a folder ``shard=N`` each, with the added column ``slot``.

    A column of ``docs`` named shard or slot is replaced.
    """
    placed = shuffled_shards(docs, **options)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    placed.select(*kept, "shard", "slot").write.partitionBy("shard").parquet(path)
