"""Relational building blocks.

The operators here are written so that a single hot key (a walk-in account,
a placeholder parcel) never forces all of its rows through one task:
per-group extremes and ranks are computed on partially aggregated data
(map-side combine), and only the small per-group result is joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.session import ensure_checkpoint_dir


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _null_safe_on_renamed(cols, renamed) -> Column:
    """Null-safe equality of ``cols`` with their ``_k_``-prefixed copies."""
    return reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_k_{r}"))
                   for c, r in zip(cols, renamed)])


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if its size is checked to be small.

    When Catalyst's estimate (from file sizes, no job) is within the session's
    broadcast limit the frame is broadcast at once; otherwise a bounded count
    reads at most ``max_rows + 1`` rows and broadcasts only if there are no
    more than ``max_rows``.  Beyond that the frame is returned unhinted and
    Spark plans a shuffle join for it.
    """
    if 0 <= estimated_bytes(df) <= broadcast_limit(df.sparkSession):
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def count_if(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rows_at_extreme(df: DataFrame, keys: list[str], col: str,
                    which: str = "min") -> DataFrame:
    """Rows whose ``col`` equals the minimum (or maximum) of their group.

    Ties and repeated rows are all kept.  Rows with a NULL key or value never
    qualify.  The extreme is a partial aggregate, so a hot key is reduced
    map-side; the join back is on the keys and ``col``.
    """
    agg = F.min(col) if which == "min" else F.max(col)
    base = df.where(F.col(col).isNotNull())
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    extreme = base.groupBy(*keys).agg(agg.alias(col))
    return base.join(extreme, [*keys, col]).select(*df.columns)


def first_row_per_group(df: DataFrame, keys: list[str],
                        order: list[Column]) -> DataFrame:
    """Exactly one row per group: the first by ``order`` (row_number = 1).

    Spark pushes the ``= 1`` limit below the shuffle (WindowGroupLimit), so
    each map task forwards only its local best rows per group.
    """
    rn = F.row_number().over(W.partitionBy(*_cols(keys)).orderBy(*order))
    return (df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def earliest_on_or_after(events: DataFrame, anchors: DataFrame, key: str,
                         t: str, anchor_t: str,
                         tie_breakers: list[Column]) -> DataFrame:
    """For each anchored key, the single earliest event with t >= anchor_t.

    Ties on ``t`` are settled by ``tie_breakers``.  Events are reduced to the
    first of each (key, t) before they meet the anchors, so a busy key brings
    one row per value of ``t``.  Returns the event columns of the chosen row.
    """
    other = [c for c in events.columns if c not in (key, t)]
    first = F.min(F.struct(*[tb.alias(f"_tb{i}") for i, tb in enumerate(tie_breakers)],
                           *[F.col(c).alias(c) for c in other])).alias("_row")
    reached = (events.groupBy(key, t).agg(first).join(anchors.select(key, anchor_t), key)
               .where(F.col(t) >= F.col(anchor_t)))
    return (reached.groupBy(key).agg(F.min(F.struct(t, "_row")).alias("_best"))
            .select(key, f"_best.{t}", *[F.col(f"_best._row.{c}").alias(c) for c in other]))


def latest_day_before(events: DataFrame, anchors: DataFrame, key: str,
                      t: str, anchor_t: str) -> DataFrame:
    """All events on the last ``t`` strictly before each key's anchor.

    Only distinct (key, t) pairs meet the anchors; events are then joined on
    both, so a busy key is spread over its days.
    """
    last = (events.select(key, t).distinct().join(anchors.select(key, anchor_t), key)
            .where(F.col(t) < F.col(anchor_t)).groupBy(key).agg(F.max(t).alias(t)))
    return events.join(last, [key, t]).select(*events.columns)


def running_total(df: DataFrame, keys: list[str], order_col: str,
                  value: Column, out: str) -> DataFrame:
    """Cumulative sum of ``value`` per group in ``order_col`` order.

    Rows with equal ``order_col`` share one total (a RANGE frame), and the
    total is NULL until the first non-NULL value.  The values are first
    summed per (keys, order_col), the window runs over those daily sums
    (one row per group and day), and the totals are joined back, so a group
    with many rows per day never piles up in one task.
    """
    daily = (df.groupBy(*keys, order_col)
             .agg(F.sum(value).alias("_day_sum")))
    w = (W.partitionBy(*keys).orderBy(order_col)
         .rowsBetween(W.unboundedPreceding, W.currentRow))
    totals = daily.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          F.col(order_col).alias("_k_order"),
                          F.sum("_day_sum").over(w).alias(out))
    on = _null_safe_on_renamed(keys + [order_col], keys + ["order"])
    return (df.join(totals, on=on, how="inner")
            .drop(*[f"_k_{k}" for k in keys], "_k_order"))


def rank_flagged(df: DataFrame, keys: list[str], order_col: str,
                 flag: Column, out: str) -> DataFrame:
    """SQL ``rank()`` of ``order_col`` among each group's flagged rows.

    Flagged rows get 1 + the number of flagged rows of the group with a
    smaller ``order_col`` (equal values share a rank and the next rank skips);
    other rows get NULL.  Counting is done on per-(group, value) counts, so
    the window sees one row per distinct value, not one per input row.
    """
    flagged = df.where(flag)
    counts = flagged.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_n"))
    w = (W.partitionBy(*keys).orderBy(order_col)
         .rowsBetween(W.unboundedPreceding, -1))
    ranks = counts.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(order_col).alias("_k_order"),
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("_rank"))
    marked = df.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    on = _null_safe_on_renamed(keys + [order_col], keys + ["order"]) & F.col("_flag")
    return (marked.join(ranks, on=on, how="left")
            .withColumn(out, F.when(F.col("_flag"), F.col("_rank")))
            .drop(*[f"_k_{k}" for k in keys], "_k_order", "_rank", "_flag"))


def group_count_ranked(df: DataFrame, keys: list[str], item: str,
                       tie_breaker: Column | None = None) -> DataFrame:
    """Per group, the ``item`` with the most rows (one row per group).

    Rows are counted per (group, item) first, so the window ranks at most
    one row per distinct item of a group.
    """
    counts = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_count"))
    order = [F.col("_count").desc(), tie_breaker if tie_breaker is not None
             else F.col(item).asc()]
    return first_row_per_group(counts, keys, order)


def split_quarantine(df: DataFrame, reason: Column):
    """(good, bad) split of ``df``; bad rows carry a non-NULL ``reason``."""
    tagged = df.withColumn("reason", reason)
    bad = tagged.where(F.col("reason").isNotNull())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return good, bad


def _desc_nulls_lowest_key(cols) -> Column:
    """A struct whose maximum is the best row by ``cols`` descending, with
    NULL ranked lowest in every column."""
    fields = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        fields += [c.isNotNull().alias(f"_p{i}"), c.alias(f"_v{i}")]
    return F.struct(*fields)


def best_rows_with_ties(df: DataFrame, keys: list[str],
                        desc_cols: list) -> DataFrame:
    """Every row whose ``desc_cols`` equal its group's best (rank = 1).

    Groups compare NULL keys as equal.  Instead of sorting each group in one
    task (a group may hold half of the table), the best key is a grouped
    ``max`` that aggregates partially before the shuffle, and the rows that
    carry it are found with an equi-join on (group, key).
    """
    keyed = df.withColumn("_best_key", _desc_nulls_lowest_key(desc_cols))
    best = (keyed.groupBy(*keys).agg(F.max("_best_key").alias("_best_key"))
            .select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                    F.col("_best_key").alias("_k_best")))
    on = (_null_safe_on_renamed(keys, keys)
          & F.col("_best_key").eqNullSafe(F.col("_k_best")))
    return (keyed.join(best, on=on, how="inner")
            .select(*df.columns))


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes; no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark) -> int:
    """The session's broadcast size limit in bytes (-1 when disabled)."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
               .byteStringAsBytes(text)) if not text.strip().startswith("-") else -1


def join_to_written(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join a large side to a side with one row per key that is written first.

    An aggregate joined directly fixes how the large side is dealt out, and a
    key with a great share of its rows stays in one task.  Against a written
    table adaptive execution sees the sizes and splits such a key.
    """
    ensure_checkpoint_dir(big.sparkSession)
    return big.join(small.checkpoint(), on, how)


def number_rows(df: DataFrame, keys: list[str], order_col: str, out: str = "row_num",
                width: int = 1_000_000) -> DataFrame:
    """``row_number()`` of the whole number ``order_col`` within equal ``keys``
    (NULL keys equal).

    Each group is numbered in ranges of ``width`` values of ``order_col`` and
    shifted by the rows in its earlier ranges, so a group of any size is spread
    over tasks that sort at most ``width`` distinct values.
    """
    pieced = df.withColumn("_piece", F.floor(F.col(order_col) / width))
    counts = pieced.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy(*keys).orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_k_{k}") for k in [*keys, "_piece"]],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(W.partitionBy(*keys, "_piece").orderBy(order_col))
    return (pieced.withColumn("_local", local)
            .join(offsets, _null_safe_on_renamed([*keys, "_piece"], [*keys, "_piece"]))
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .select(*df.columns, out))
