"""Near-duplicate documents by SimHash and a binary trie self-join.

Each document's word shingles vote on 64 bits.  Two documents are linked when
their fingerprints differ in at most ``max_bits`` bits, and linked documents
form groups.

The self-join runs over distinct fingerprints.  The 64 bits are cut into
``max_bits + 2`` blocks, of which a linked pair leaves at least two untouched,
so a trie that starts with those two blocks only ever pairs fingerprints below
the same top node: that node is the shuffle key.  Below it, pairs of trie nodes
are followed down together, adding up the bits in which they part and dropping
a pair once it has spent its error budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatework.operators.graph import component_labels
from slatework.session import ensure_checkpoint_dir

HASH_SEED = 42
# Fingerprints below one top node that a single task may join; a fuller node
# is cut into pieces whose pairs go to different tasks.
PIECE = 50_000
FRONTIER = 1_000_000
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text, as an unsigned 64-bit number.

    ASCII letters are lower-cased, words are runs without ASCII white space,
    and every occurrence of a shingle votes.  A text with fewer words than a
    shingle is one shingle; a text without words, or NULL, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = map(slice, starts[:n].tolist(), ends[len(words) - n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans),
                             repeat(HASH_SEED)), np.uint64, n)
    # Eight counters share one 64-bit word, so up to 255 hashes are summed at once.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    votes = np.empty((8, 8), np.int64)  # [bit within byte, byte]
    for bit in range(8):
        lanes = ((padded >> np.uint64(bit)) & _LANES).reshape(-1, 255).sum(1, dtype=np.uint64)
        votes[bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    set_bits = (2 * votes > n).T.ravel()
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) of every row, the fingerprint held as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=["id", "fp"])
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, fp long"))


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the position of a group's first member) after linking a to b."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return labels
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_groups(bounds: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Group the fingerprints below each top node.

    ``values`` (unsigned, ascending and distinct between two ``bounds``) is the
    trie in leaf order: a node is a range of it.  Returns for every value the
    position of the first member of its group.  Closest pairs are linked first,
    and later descents leave out node pairs that one group already covers, so a
    dense group of near copies isn't paired one by one.
    """
    labels = np.arange(len(values))
    for budget in range(1, max_bits + 1):
        changes = np.concatenate(([0], np.cumsum(np.diff(labels) != 0)))
        # Each entry: next bit, the two nodes' ranges and the bits spent so far.
        lo, hi = bounds[:-1], bounds[1:]
        stack = [(63, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
        while stack:
            bit, a0, a1, b0, b1, spent = stack.pop()
            own = a0 == b0
            one_group = ((changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0])
                         & (labels[a0] == labels[b0]))
            keep = ~one_group & ~(own & (a1 - a0 < 2))
            a0, a1, b0, b1, spent, own = (x[keep] for x in (a0, a1, b0, b1, spent, own))
            if not len(a0):
                continue
            if bit < 0:
                labels = _join_labels(labels, a0, b0)
                changes = np.concatenate(([0], np.cumsum(np.diff(labels) != 0)))
                continue
            if len(a0) > FRONTIER:
                half = len(a0) // 2
                stack += [(bit, a0[s], a1[s], b0[s], b1[s], spent[s])
                          for s in (slice(half, None), slice(half))]
                continue
            # Values of a node are sorted, so those with this bit set come last.
            a_mid, b_mid = (_first_set(values, bit, x0, x1) for x0, x1 in ((a0, a1), (b0, b1)))
            pairs = [(a0, a_mid, b0, b_mid, spent, None), (a_mid, a1, b_mid, b1, spent, None),
                     (a0, a_mid, b_mid, b1, spent + 1, None), (a_mid, a1, b0, b_mid, spent + 1, ~own)]
            parts = []
            for x0, x1, y0, y1, cost, only in pairs:
                ok = (x0 < x1) & (y0 < y1) & (cost <= budget)
                if only is not None:
                    ok &= only
                parts.append([x[ok] for x in (x0, x1, y0, y1, cost)])
            stack.append((bit - 1, *(np.concatenate(x) for x in zip(*parts))))
    return labels


def _first_set(values: np.ndarray, bit: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Where in each range [lo, hi) the values with ``bit`` set begin."""
    lo, hi = lo.copy(), hi.copy()
    shift = np.uint64(bit)
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        is_set = (values[np.minimum(mid, len(values) - 1)] >> shift) & np.uint64(1) == 1
        hi = np.where(open_ & is_set, mid, hi)
        lo = np.where(open_ & ~is_set, mid + 1, lo)
    return lo


def _join_nodes(max_bits: int):
    """Batches of (node, fp) in that order -> links (a, b) that span each group."""
    def links(node: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(node)) + 1, [len(node)]))
        # The sort is by signed value; the trie's order is by unsigned value.
        order = np.lexsort((fp.view(np.uint64), np.repeat(np.arange(len(bounds) - 1),
                                                          np.diff(bounds))))
        fp = fp[order]
        first = trie_groups(bounds, fp.view(np.uint64), max_bits)
        linked = first != np.arange(len(fp))
        return pa.RecordBatch.from_arrays([pa.array(fp[linked]), pa.array(fp[first[linked]])],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            node = np.concatenate((node, batch.column(0).to_numpy()))
            fp = np.concatenate((fp, batch.column(1).to_numpy()))
            # The last node may go on in the next batch.
            whole = int(np.searchsorted(node, node[-1])) if len(node) else 0
            if whole:
                yield links(node[:whole], fp[:whole])
                node, fp = node[whole:], fp[whole:]
        if len(node):
            yield links(node, fp)
    return run


def linked_fingerprints(distinct_fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``distinct_fps`` has one column ``fp`` without repeats.  Within a group only
    enough links to connect it are returned.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for clean in combinations(range(blocks), 2):
        mask = sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in clean)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    nodes = distinct_fps.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("long")))
        for i, m in enumerate(masks)])).alias("top"))
    shared = (nodes.groupBy("top").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    pieces = F.ceil(F.col("n") / PIECE)
    own = F.pmod(F.xxhash64("fp", F.lit(1)), pieces)
    units = (nodes.join(shared, "top")
             .select("top", "fp", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other"))
             .select(F.xxhash64("top", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("node"), "fp"))
    return (units.repartition("node").sortWithinPartitions("node", "fp")
            .mapInArrow(_join_nodes(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is 16 hex digits, ``component_id`` the smallest id of the
    document's group (its own if it has no near copy).  NULL and empty texts
    share fingerprint zero and group like any other; repeated rows are all
    returned; an empty table gives no rows; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fps = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    first = fps.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    labels = component_labels(linked_fingerprints(first.select("fp"), max_bits), "a", "b")
    grouped = first.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
    smallest = (grouped.where("component is not null")
                .groupBy("component").agg(F.min("first").alias("smallest")).checkpoint())
    # Written first, so that a fingerprint shared by very many documents can be
    # split over several tasks in the last join.
    groups = (grouped.join(smallest, "component", "left")
              .select("fp", F.coalesce("smallest", "first").alias("component_id")).checkpoint())
    return (fps.join(groups, "fp")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents whose id names their group: one of each group of near copies.

    Rows that repeat an id stay or go together, and stay if one of them names a
    group, so no group loses all its rows.  Rows with a NULL id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = (groups.groupBy(id_col).agg(F.bool_and(F.col("component_id") != F.col(id_col)).alias("copy"))
               .where("copy").select(id_col))
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
