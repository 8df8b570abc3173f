"""Facts about many documents, packed into one row per block of documents and range of hashes.

A row per fact would cost more than the fact itself.  Blocks combine what they
have in common first, so that what all documents share is sent once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatework.operators.relational import estimated_bytes
from slatework.session import written

BLOCK_BYTES = 24 << 20  # text handled at once
RANGE_BYTES = 16 << 20  # stored text for which there is one range
UNKNOWN_BYTES = 1 << 50  # Spark's estimates are beyond this where it knows no size


def range_count(docs: DataFrame) -> int:
    """As many ranges as keep one range's facts small, whatever the size of ``docs``."""
    size = estimated_bytes(docs)
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               size // RANGE_BYTES if size < UNKNOWN_BYTES else 1)


def blocks(batches: Iterator[pa.RecordBatch], most: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The rows in tables with about ``most`` bytes of text."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            held.append(batch.slice(at, 500))
            size += held[-1].column("text").nbytes
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def by_range(rows: DataFrame, count: int) -> DataFrame:
    """Each range's rows in a partition of their own."""
    return rows.repartitionById(count, "range")


def zipped(texts: DataFrame) -> DataFrame:
    """Rows whose last column, ``text``, is compressed to ``zipped`` before a shuffle; NULL is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [pack.compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(packed, pa.binary())],
                                             names=[*batch.schema.names[:-1], "zipped"])
    schema = T.StructType([*texts.schema.fields[:-1], T.StructField("zipped", T.BinaryType())])
    return texts.mapInArrow(run, schema)


def numbered(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, bool]:
    """(doc, id, text, row) with a number per row that ascends by id, and whether it is the id.

    Rows without an id come first; they, and rows that share one, are in order of a
    hash of their texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    whole = rows.schema["id"].dataType.typeName() in ("byte", "short", "integer", "long")
    if whole and rows.groupBy("id").count().where("count > 1 OR id IS NULL").isEmpty():
        return rows.select(F.col("id").cast("long").alias("doc"), "id", "text", "row"), True
    parts = range_count(docs)
    rows = written(rows.withColumn("code", F.xxhash64("text")).repartitionByRange(parts, F.asc_nulls_first("id"), "code")
                   .withColumn("part", F.spark_partition_id()), "numbered_texts")
    before = (rows.groupBy("part").count()
              .select("part", F.sum("count").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)).alias("before")))
    place = F.row_number().over(W.partitionBy("part").orderBy(F.asc_nulls_first("id"), "code"))
    return written(rows.withColumn("place", place).join(F.broadcast(before), "part")
                   .select((F.coalesce("before", F.lit(0)) + F.col("place")).alias("doc"), "id", "text", "row"),
                   "numbered_texts"), False
