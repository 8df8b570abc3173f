"""A Merkle tree over a dataset, with a proof for every row.

1. *Leaves.*  A row's digest covers the chosen columns, each with its length.
2. *Index.*  Each group's ids form a bitmap of 64-bit words, of which only those
   with an id are kept, with the number of rows before each word.  Bitmaps of
   parts of the data merge by OR, and the set bits below an id give its leaf's
   place, so leaves are never sorted.
3. *Levels.*  Leaves go to arrays of ``2**WIDTH`` neighbouring places.  Each array
   is hashed up to one node, and these nodes form the arrays of the next pass.
4. *Root.*  The groups' roots, in order of the group, form one more tree.

A node is the hash of its two children, the last of a level that of its only one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.operators.relational import number_rows
from slatework.session import ensure_checkpoint_dir, written

WIDTH = 8  # levels hashed in one pass
SPAN = 12  # 2**SPAN words of the bitmap are summed by one task


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (lowercase hex) of the columns in order: ``-`` for NULL, else the
    value as text after its length in bytes and a colon."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _height(leaves: Column) -> Column:
    """Levels above so many leaves."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``slot`` in its group, from 0, and the group's ``height``."""
    keyed = leaves.withColumn("word", F.struct("group", F.shiftright("id", 6).alias("number")))
    words = keyed.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, int(id & 63)))").alias("bits"),
                                      F.count(F.lit(1)).alias("rows"))
    words = words.withColumn("span", F.struct("word.group", F.shiftright("word.number", SPAN).alias("number")))
    earlier = (W.unboundedPreceding, -1)
    spans = (words.groupBy("span").agg(F.sum("rows").alias("in_span"))
             .select("span",
                     F.sum("in_span").over(W.partitionBy("span.group").orderBy("span.number")
                                           .rowsBetween(*earlier)).alias("before_span"),
                     _height(F.sum("in_span").over(W.partitionBy("span.group"))).alias("height")))
    in_span = F.sum("rows").over(W.partitionBy("span").orderBy("word.number").rowsBetween(*earlier))
    index = (words.withColumn("before", in_span).join(spans, "span")
             .select("word", "bits", "height", (F.bit_count("bits") < F.col("rows")).alias("repeats"),
                     (F.coalesce("before", F.lit(0)) + F.coalesce("before_span", F.lit(0))).alias("before"))
             .withColumn("repeats", F.coalesce("repeats", F.lit(True))).checkpoint())
    found = keyed.join(index, "word")
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, int(id & 63))"))
    columns = ["group", "height", "leaf", "row"]
    placed = found.where("not repeats").select(*columns, (F.col("before") + lower).alias("slot"))
    if index.where("repeats").isEmpty():
        return placed
    # Rows that share an id, or have none, follow one another by digest.
    order = F.expr("shiftleft(coalesce(id & 63, 0L), 52) + cast(conv(substring(leaf, 1, 13), 16, 10) AS long)")
    numbered = number_rows(found.where("repeats").withColumn("order", order), ["word"], "order", "nth", 2**44)
    return placed.union(numbered.select(*columns, F.col("before") + F.col("nth") - 1))


def _level_above(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: F.sha2(
        F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256))


def _steps(slot: Column, levels: Column) -> Column:
    """What stands before and after a node and its ancestors when they are hashed."""
    def step(depth: Column) -> Column:
        at = F.call_function("shiftright", slot, depth)
        other = F.coalesce(F.get(F.get(levels, depth), at.bitwiseXOR(F.lit(1))), F.lit(""))
        second = at.bitwiseAND(F.lit(1)) == 1
        return F.struct(F.when(second, other).otherwise("").alias("before"),
                        F.when(second, "").otherwise(other).alias("after"))
    depths = F.sequence(F.lit(0), F.size(levels) - 2)
    return F.when(F.size(levels) > 1, F.transform(depths, step)).otherwise(F.array().cast(
        "array<struct<before:string,after:string>>"))


def _climb(nodes: DataFrame, height: int) -> DataFrame:
    """(group, height, leaf, row, slot) nodes, of trees up to ``height`` levels high,
    -> (group, leaf, row, steps, top) with the way to each tree's top."""
    slot = F.col("slot").bitwiseAND(F.lit(2**WIDTH - 1)).cast("int").alias("slot")
    arrays = (nodes.groupBy(F.struct("group", F.shiftright("slot", WIDTH).alias("number")).alias("array"))
              .agg(F.max("height").alias("height"), F.collect_list(F.struct(slot, "leaf", "row")).alias("slots")))
    leaves = F.transform(F.array_sort(F.transform("slots", lambda s: F.struct(s.slot, s.leaf))), lambda s: s.leaf)
    above = F.filter(F.sequence(F.lit(1), F.lit(WIDTH)), lambda i: i <= F.col("height"))
    levels = F.aggregate(above, F.array(leaves), lambda done, _: F.array_append(done, _level_above(F.element_at(done, -1))))
    arrays = written(arrays.withColumn("levels", levels), "manifest_levels")
    top = F.get(F.element_at("levels", -1), F.lit(0))
    if height <= WIDTH:
        arrays = arrays.withColumn("top", top).withColumn("rest", F.expr("filter(array(struct('' before, '' after)), x -> false)"))
    else:
        upper = _climb(arrays.select("array.group", (F.greatest(F.col("height") - WIDTH, F.lit(0))).alias("height"),
                                     top.alias("leaf"), F.col("array").alias("row"), F.col("array.number").alias("slot")),
                       height - WIDTH)
        arrays = arrays.join(upper.select(F.col("row").alias("array"), F.col("steps").alias("rest"), "top"), "array")
    return arrays.select("array.group", "top", F.inline(F.transform("slots", lambda s: F.struct(
        s.leaf.alias("leaf"), s.row.alias("row"),
        F.concat(_steps(s.slot, F.col("levels")), F.col("rest")).alias("steps")))))


def prove_rows(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
               keep: Sequence[str] = ()) -> DataFrame:
    """Every row's ``leaf``, its group's ``subroot``, the ``root`` and the ``proof``.

    ``row`` has the id and the columns named in ``keep``.  ``proof`` lists from the
    leaf to the root what is put before and after a node to hash it to the next, so
    ``folded_root(leaf, proof)`` is the root if, and only if, the row is unchanged.

    Leaves ascend by id, a whole number, within a group.  Rows without an id come
    first; they, and rows that share an id, are in order of their digests.  NULL is a
    group of its own, the first.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = list(dict.fromkeys([id_col, *keep]))
    leaves = written(docs.select(F.col(group_col).alias("group"), F.col(id_col).cast("long").alias("id"),
                                 row_digest(columns).alias("leaf"), F.struct(*kept).alias("row")), "manifest_leaves")
    placed = _placed(leaves)
    highest = leaves.groupBy("group").count().agg(F.max(_height(F.col("count"))), F.count(F.lit(1))).first()
    proved = _climb(placed, highest[0] or 0)
    # One row per group from here on.
    roots = proved.groupBy(F.struct("group").alias("key")).agg(F.first("top").alias("leaf"))
    order = F.row_number().over(W.orderBy("key")) - 1
    trees = _climb(roots.select(F.lit(0).alias("group"), _height(F.lit(highest[1])).alias("height"), "leaf",
                                F.col("key").alias("row"), order.alias("slot")), highest[1].bit_length())
    trees = trees.select(F.col("row").alias("key"), F.col("steps").alias("last"), F.col("top").alias("root"))
    return (proved.withColumn("key", F.struct("group")).join(trees, "key")
            .select("row", "leaf", F.col("top").alias("subroot"), "root", F.concat("steps", "last").alias("proof")))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))
