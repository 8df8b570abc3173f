"""Interleaving sources in target proportions by Pfair scheduling.

Each source's documents are cut into blocks of about ``block_chars`` characters.
A source with share s of the mix has block j released at slot j / s and due by
slot (j + 1) / s.  Running, in every slot, the released block that is due first
keeps each source less than one block from its share at any time.

Shares are whole numbers of blocks in a frame of slots, so the schedule of one
frame repeats.  Only that frame, whose length is set by a parameter, is
scheduled slot by slot; each block finds its slot in it by arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.session import ensure_checkpoint_dir

BLOCK_CHARS = 65_536
FRAME = 1_000
# Parts that each source is dealt into, so that no task orders a whole source: a
# source of 30 TB has about 120 MB in each.  Their sizes are small rows.
PARTS = 1 << 18
SPAN = 1 << 9


def frame_schedule(shares: DataFrame, frame: int = FRAME) -> DataFrame:
    """(source, per_frame, slots, frame) from (source, weight) rows.

    ``per_frame`` is the number of blocks the source gets in a frame, at least
    one; ``slots[j]`` is the slot of its j-th block; ``frame`` is the frame's
    length.  Weights are relative; sources with none (NULL, 0) get one block.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    ensure_checkpoint_dir(shares.sparkSession)
    totals = shares.select("source", weight.alias("weight")).groupBy().agg(
        F.sort_array(F.collect_list(F.struct("source", "weight"))).alias("sources"),
        F.sum("weight").alias("total"))
    counted = totals.select("sources", F.transform("sources", lambda s: F.greatest(
        F.lit(1), F.round(F.coalesce(F.try_divide(s["weight"], F.col("total")), F.lit(0.0)) * frame))
        .cast("int")).alias("per_frame"))
    # Written, so that the slots below read these values instead of their definitions.
    sized = counted.select("sources", "per_frame", F.aggregate(
        "per_frame", F.lit(0), lambda a, b: a + b).alias("frame")).checkpoint()

    # The state is the number of blocks served by source, then the picks so far.
    def run_slot(state, slot):
        served, n = F.slice(state, 1, F.size("per_frame")), F.size("per_frame")

        def due(done, i):
            each = F.get("per_frame", i)
            released = F.floor(done * F.col("frame") / each) <= slot
            deadline = F.ceil((done + 1) * F.col("frame") / each)
            return F.when(released & (done < each), F.struct(deadline.alias("due"), i.alias("i")))
        pick = F.array_min(F.transform(served, due))["i"]
        return F.concat(F.transform(served, lambda done, i: done + F.when(i == pick, 1).otherwise(0)),
                        F.slice(state, n + 1, F.size(state)), F.array(pick))
    picks = F.aggregate(F.sequence(F.lit(0), F.col("frame") - 1),
                        F.transform("per_frame", lambda _: F.lit(0)), run_slot)
    picked = sized.select("sources", "per_frame", "frame",
                          F.slice(picks, F.size("per_frame") + 1, F.col("frame")).alias("picks"))
    return (picked.select("sources", "per_frame", "frame", F.posexplode("picks").alias("slot", "i"))
            .select(F.get("sources", F.col("i"))["source"].alias("source"),
                    F.get("per_frame", F.col("i")).alias("per_frame"), "slot", "frame")
            .groupBy("source", "per_frame", "frame")
            .agg(F.sort_array(F.collect_list("slot")).alias("slots")))


def part_offsets(parts: DataFrame) -> DataFrame:
    """(source, part, offset): characters of the source in the parts before each.

    ``parts`` has (source, part, chars).  Sums run over spans of ``SPAN`` parts and
    inside each span, so no task orders all parts of a source.
    """
    spans = parts.withColumn("span", F.floor(F.col("part") / SPAN))

    def before(rows: DataFrame, keys: list[str], order: str, out: str) -> DataFrame:
        earlier = W.partitionBy(*keys).orderBy(order).rowsBetween(W.unboundedPreceding, -1)
        return rows.withColumn(out, F.coalesce(F.sum("chars").over(earlier), F.lit(0)))
    totals = before(spans.groupBy("source", "span").agg(F.sum("chars").alias("chars")),
                    ["source"], "span", "span_offset").drop("chars")
    return (before(spans, ["source", "span"], "part", "inside").join(totals, ["source", "span"])
            .select("source", "part", (F.col("span_offset") + F.col("inside")).alias("offset")))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS,
        seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Place every document in the mix.

    Returns ``row`` (a struct of ``columns``, by default all), ``source``,
    ``n_chars``, ``block`` (number of the source's block), its ``slot``,
    ``release`` and ``deadline``, and ``start`` (characters of the source before
    the document).  Ordered by slot and start, the rows are the mix.

    Without ``weights`` a source's weight is the square root of its characters,
    which lets small sources weigh more than their size.  Every document is used
    once: when a source runs out its later slots stay empty and the others keep
    their proportions.  A source missing from ``weights`` gets the least share.
    NULL and empty source names are one source; a NULL text has no characters.
    Within a source the order is random but fixed by ``seed``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(
        F.struct(*[docs[c] for c in columns or docs.columns]).alias("row"),
        F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"), key.alias("key"),
        F.pmod(key, F.lit(PARTS)).alias("part"))
    parts = rows.groupBy("source", "part").agg(F.sum("n_chars").alias("chars")).checkpoint()
    offsets = part_offsets(parts)
    sizes = parts.groupBy("source").agg(F.sqrt(F.sum("chars")).alias("weight"))
    if weights is not None:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        sizes = sizes.select("source", F.get(F.array(given), F.lit(0))[F.col("source")].alias("weight"))
    # One row per source, each with its slots of the frame: bounded by the frame.
    schedule = F.broadcast(frame_schedule(sizes).checkpoint())
    before = (W.partitionBy("source", "part").orderBy("key", "n_chars")
              .rowsBetween(W.unboundedPreceding, -1))
    start = F.col("offset") + F.coalesce(F.sum("n_chars").over(before), F.lit(0))
    blocks = (rows.join(offsets, ["source", "part"]).withColumn("start", start)
              .withColumn("block", F.floor(F.col("start") / block_chars)))
    frame_start = F.floor(F.col("block") / F.col("per_frame")) * F.col("frame")
    share = F.col("frame") / F.col("per_frame")
    return blocks.join(schedule, "source").select(
        "row", "source", "n_chars", "block", "start",
        (frame_start + F.get("slots", (F.col("block") % F.col("per_frame")).cast("int"))).alias("slot"),
        F.floor(F.col("block") * share).alias("release"),
        F.ceil((F.col("block") + 1) * share).alias("deadline"))


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all rows and columns, dealt to partitions in the order of the mix."""
    return (mix(docs, **options).repartitionByRange("slot", "start")
            .sortWithinPartitions("slot", "start").select("row.*"))
