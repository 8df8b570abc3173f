"""Strings of bytes that an earlier document has too, however they fall in the text.

1. *Anchors.*  Of the sequences of ``K`` bytes in a string of ``min_bytes``, the one with
   the lowest hash is its anchor, so equal strings share an anchor.  Neighbouring strings
   with one anchor are a context, and most repeats are whole contexts that occur in an
   earlier document; hashes show those.
2. *Index.*  What is left are contexts of several documents that share an anchor and bytes
   beside it, but differ further out.  Those of some anchors at a time form a text of which a
   run-compressed Burrows-Wheeler transform is built; each run's end keeps how many equal
   symbols there are up to it.
3. *Matching statistics.*  All contexts stream backwards through the transform, which
   gives each position the rows of the index that its next ``min_bytes`` bytes match.
   Where the same rows match in an earlier document, the bytes are a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatework.llm.batches import batch_writer, in_chunks, rows_of
from slatework.llm.ranges import blocks, by_range, numbered, range_count, zipped
from slatework.session import ensure_checkpoint_dir, written

K = 16
PIECE = 1 << 20  # bytes whose anchors are found at once
INDEX_BYTES = 1 << 20  # contexts that are indexed at once
HOT_CONTEXTS = 20_000  # beyond so many, an anchor's strings are compared one by one
PACKED = "range int, docs array<long>, numbers array<int>, data binary"
FOUND = "doc long, start int, stop int, anchor long"
CONTEXTS = "anchor long, doc long, start int, bytes binary"
_U = np.uint64
_BASE = _U(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0x9E3779B97F4A7C15)
    return x ^ (x >> _U(29))


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, keys) in order of the keys, which aren't negative.  Short keys are sorted together
    with their places as one number, several times as fast as their places alone."""
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()) >> (63 - bits):
        order = np.argsort(keys)
        return order, keys[order]
    both = np.sort(keys.astype(np.int64) << bits | np.arange(len(keys)))
    return both & ((1 << bits) - 1), both >> bits


_VALUE = _mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base, and of its inverse, modulo 2**64."""
    inverse = pow(int(_BASE), -1, 2**64)
    return tuple(np.multiply.accumulate(np.append(_U(1), np.full(size, b, np.uint64))) for b in (_BASE, _U(inverse)))


def _contexts(data: np.ndarray, lengths: np.ndarray, min_bytes: int) -> np.ndarray:
    """Contexts of texts laid end to end: rows (text, start, strings, anchor's hash,
    context's hash, hash of the bytes before the anchor, and after it; 0: not in the context)."""
    ends = np.cumsum(lengths)
    begins = ends - lengths
    power, inverse = _powers(max(PIECE * 2, 1 << int(len(data)).bit_length()))
    sums = np.append(_U(0), np.cumsum(_VALUE[data] * power[:len(data)]))

    def hashed(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((sums[stop] - sums[start]) * inverse[start])
    if len(data) < min_bytes:
        return np.empty((7, 0), np.uint64)
    keys = _mix((sums[K:] - sums[:-K]) * inverse[:len(data) - K + 1])
    lowest = (keys & _U(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    width, done = min_bytes - K + 1, 1
    while done < width:  # the minimum over twice as many each time
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    anchor = (lowest & _U(0xFFFFFFFF)).astype(np.int64)
    whole = np.maximum(lengths - min_bytes + 1, 0)  # strings that don't leave their text
    inside = np.repeat(np.tile([True, False], len(lengths)), np.column_stack([whole, lengths - whole]).ravel())
    inside = inside[:len(anchor)]
    edge = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | np.diff(inside, prepend=False))
    strings = np.diff(np.append(edge, len(anchor)))[inside[edge]]
    start = edge[inside[edge]]
    at, text = anchor[start], np.searchsorted(ends, start, "right")
    side = (min_bytes - K + 1) // 2
    stop = start + strings + min_bytes - 1
    before, after = at - side >= start, at + K + side <= stop
    left = hashed(np.where(before, at - side, 0), at) >> _U(48) | _U(1)
    right = hashed(at + K, np.where(after, at + K + side, at + K)) >> _U(48) | _U(1)
    context = hashed(start, stop) + (at - start).astype(np.uint64)
    return np.vstack([text.astype(np.uint64), (start - begins[text]).astype(np.uint64), strings.astype(np.uint64),
                      _mix(keys[at]), context, np.where(before, left, 0), np.where(after, right, 0)])


def _block_contexts(table: pa.Table, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """(each context's document, the contexts) of a block; long texts go in overlapping pieces."""
    found, held, size = [], [], 0

    def flush() -> None:
        docs, firsts, parts = zip(*held)
        rows = _contexts(np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64), min_bytes)
        text = rows[0].astype(np.int64)
        rows[1] += np.array(firsts, np.uint64)[text]
        found.append((np.array(docs, np.int64)[text], rows[1:]))
        held.clear()
    for doc, text in zip(table.column("doc").to_pylist(), table.column("text")):
        data = (text.as_py() or "").encode("utf-8", "surrogatepass")
        for first in range(0, max(len(data) - min_bytes + 1, 0), PIECE):
            held.append((doc, first, data[first:first + PIECE + min_bytes - 1]))
            size += len(held[-1][2])
            if size >= PIECE:
                flush()
                size = 0
    if held:
        flush()
    if not found:
        return np.empty(0, np.int64), np.empty((6, 0), np.uint64)
    return np.concatenate([d for d, _ in found]), np.hstack([rows for _, rows in found])


def _known(doc: np.ndarray, context: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same context.

    Contexts are ordered by 40 bits of their hash.  If a different one has the same bits, it can
    come between equal ones and hide that they are; the later steps find those.
    """
    order, _ = _in_order(context & ((1 << 40) - 1))
    new = np.append(True, np.diff(context[order]) != 0)[:len(doc)]
    new[1:] |= np.diff(anchor[order]) != 0
    first = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    known = np.empty(len(doc), bool)
    known[order] = doc[order] > first[np.cumsum(new) - 1]
    return known


def _shared(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether another document has the same key."""
    order, key = _in_order(key)
    new = np.append(True, np.diff(key) != 0)[:len(doc)]
    starts, docs = np.flatnonzero(new), doc[order]
    several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts) if len(docs) else new
    shared = np.empty(len(doc), bool)
    shared[order] = several[np.cumsum(new) - 1]
    return shared


def _merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in order, those that touch within a document as one."""
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1]))[:len(doc)]
    last = np.append(new[1:], True)[:len(doc)]
    return doc[new], start[new], stop[last]


def _pack_contexts(min_bytes: int, ranges: int):
    """(doc, text) rows -> each block's contexts by range of their anchors' hashes.

    Contexts that an earlier document of the block has are repeats already; they leave
    as spans, in rows without ``data``.
    """
    def row(number: int, docs: np.ndarray, numbers: np.ndarray, data: bytes | None) -> pa.RecordBatch:
        lists = [pa.ListArray.from_arrays([0, len(a)], pa.array(a, t)) for a, t in ((docs, pa.int64()), (numbers, pa.int32()))]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *lists, pa.array([data], pa.binary())],
                                          names=["range", "docs", "numbers", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for count, table in enumerate(blocks(batches)):
            doc, rows = _block_contexts(table, min_bytes)
            if not len(doc):
                continue
            known = _known(doc, rows[3], rows[2])
            start = rows[0].astype(np.int64)
            docs, starts, stops = _merged(doc[known], start[known], (start + rows[1].astype(np.int64) + min_bytes - 1)[known])
            if len(docs):
                yield row((int(docs[0]) + count) % ranges, docs, np.concatenate([starts, stops]), None)
            doc, rows = doc[~known], rows[:, ~known]
            number = ((rows[2] >> _U(40)) * _U(ranges) >> _U(24)).astype(np.int64)
            order = np.argsort(number, kind="stable")
            for part in np.split(order, np.cumsum(np.bincount(number, minlength=ranges))[:-1]):
                if len(part):
                    docs, own = doc[part], rows[:, part]
                    new = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
                    columns = [np.diff(own[0].astype(np.int32), prepend=np.int32(0)), own[1].astype(np.uint8),
                               own[2].astype(np.uint32), own[3].astype(np.uint32), (own[3] >> _U(32)).astype(np.uint8),
                               own[4].astype(np.uint16), own[5].astype(np.uint16)]
                    yield row(int(number[part[0]]), docs[new], np.diff(np.append(new, len(part))),
                              pack.compress(b"".join(c.tobytes() for c in columns)))
    return run


def _unpack(docs: np.ndarray, numbers: np.ndarray, data: bytes) -> tuple[np.ndarray, ...]:
    doc = np.repeat(docs, numbers)
    raw, at, columns = zstandard.ZstdDecompressor().decompress(data), 0, [doc]
    for kind in (np.int32, np.uint8, np.uint32, np.uint32, np.uint8, np.uint16, np.uint16):
        columns.append(np.frombuffer(raw, kind, len(doc), at))
        at += columns[-1].nbytes
    doc, start, strings, anchor, low, high, left, right = columns
    return (doc, np.cumsum(start, dtype=np.int64), strings.astype(np.int64), anchor.astype(np.int64),
            low.astype(np.int64) | high.astype(np.int64) << 32, left.astype(np.int64), right.astype(np.int64))


def _compare_contexts(min_bytes: int):
    """One range's contexts -> the spans that are repeats (``anchor`` NULL), and the contexts
    that share their anchor and the bytes on one side of it with another document."""
    def out(anchor, doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(start, pa.int32()), pa.array(stop, pa.int32()),
             pa.nulls(len(doc), pa.int64()) if anchor is None else pa.array(anchor)], names=["doc", "start", "stop", "anchor"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, number = [], 0
        for batch in batches:
            for i, data in enumerate(batch.column(3).to_pylist()):
                docs, numbers = (batch.column(c)[i].values.to_numpy() for c in (1, 2))
                if data is None:
                    yield out(None, docs, *np.split(numbers, 2))
                else:
                    number = batch.column(0)[i].as_py()
                    packed.append(_unpack(docs, numbers, data))
        if not packed:
            return
        doc, start, strings, anchor, context, left, right = map(np.concatenate, zip(*packed))
        packed.clear()
        stop = start + strings + min_bytes - 1
        known = _known(doc, context, anchor)
        yield out(None, doc[known], start[known], stop[known])
        rest = np.flatnonzero(~known)
        shared = np.zeros(len(rest), bool)
        for side in (left, right):
            has = np.flatnonzero(side[rest] > 0)
            shared[has] |= _shared(doc[rest[has]], anchor[rest[has]] << 16 | side[rest[has]])
        rest = rest[shared]
        yield out(number << 32 | anchor[rest], doc[rest], start[rest], stop[rest])
    return run


class RunIndex:
    """A run-compressed Burrows-Wheeler transform of strings, each with an end of its own."""

    def __init__(self, strings: list[bytes], match: int):
        lengths = np.fromiter(map(len, strings), np.int64)
        self.ends = np.cumsum(lengths + 1) - 1
        self.symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int64) + len(strings)
        self.symbols[self.ends] = np.arange(len(strings))
        n = self.size = len(self.symbols)
        rank, width, half = self.symbols, 1, None
        while width <= lengths.max():  # order by twice as many bytes each time
            if width * 2 > match and half is None:
                half, gap = rank, match - width
            rows, keys = _in_order(rank * (n + 256) + np.append(rank[width:], np.zeros(width, np.int64))[:n])
            rank = np.empty(n, np.int64)
            rank[rows] = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)
            width *= 2
        # Neighbouring rows that begin with the same ``match`` bytes.
        beyond = np.append(half, np.full(gap, -1))
        new = np.append(True, (np.diff(half[rows]) != 0) | (np.diff(beyond[rows + gap]) != 0))
        self.first_row = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        starts = np.flatnonzero(new)
        self.last_row = np.append(starts[1:], n)[np.cumsum(new) - 1]
        before = self.symbols[rows - 1]
        starts = np.flatnonzero(np.diff(before, prepend=-1))
        order = np.lexsort((starts, before[starts]))
        self.start, self.symbol = starts[order], before[starts][order]
        self.run_end = np.cumsum(np.diff(np.append(starts, n))[order])  # equal and lower symbols up to a run's end
        self.key = self.symbol * (n + 1) + self.start

    def extend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row to which ``row`` leads when ``symbol`` is put before the match."""
        run = np.searchsorted(self.key, symbol * (self.size + 1) + row) - 1
        end = np.where(run >= 0, self.run_end[run], 0)
        begun = np.where(run > 0, self.run_end[run - 1], 0)
        within = (run >= 0) & (self.symbol[run] == symbol)
        return np.where(within, np.minimum(begun + row - self.start[run], end), end)

    def stream(self, match: int) -> np.ndarray:
        """For each position the first row that its next ``match`` bytes match, -1 at the strings' ends."""
        found = np.full(self.size, -1)
        begins = np.append(0, self.ends[:-1] + 1)
        low, high, depth = np.zeros_like(begins), np.full_like(begins, self.size), 0
        active = np.arange(len(begins))
        while len(active := active[self.ends[active] - depth > begins[active]]):
            depth += 1
            # Look-ups in order of their runs are next to one another in memory.
            symbol = self.symbols[self.ends[active] - depth]
            active = active[_in_order(symbol * (self.size + 1) + low[active])[0]]
            at = self.ends[active] - depth
            low[active], high[active] = (self.extend(self.symbols[at], rows[active]) for rows in (low, high))
            if depth >= match:  # forget the bytes beyond
                high[active] = self.last_row[low[active]]
                found[at] = low[active] = self.first_row[low[active]]
        return found


def _index_contexts(min_bytes: int):
    """(anchor, doc, start, bytes) rows, sorted by anchor -> the spans that are repeats."""
    write = batch_writer("doc long, start int, stop int")

    def spans(rows: list[tuple]) -> Iterator[tuple]:
        _, docs, starts, texts = zip(*rows)
        index = RunIndex(texts, min_bytes)
        row = index.stream(min_bytes)
        at = np.flatnonzero(row >= 0)
        text = np.searchsorted(index.ends, at)
        doc = np.array(docs)[text]
        first = np.full(index.size, np.iinfo(np.int64).max)
        np.minimum.at(first, row[at], doc)
        later = doc > first[row[at]]
        start = (at - np.append(0, index.ends + 1)[text] + np.array(starts)[text])[later]
        order = np.lexsort((start, doc[later]))
        return zip(*(a.tolist() for a in _merged(doc[later][order], start[order], start[order] + min_bytes)))

    def marked(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, group in groupby(rows, key=itemgetter(0)):
            group = list(group)
            held += group
            size += sum(len(r[3]) for r in group)
            if size >= INDEX_BYTES:
                yield from spans(held)
                held, size = [], 0
        if held:
            yield from spans(held)
    return lambda batches: in_chunks(marked(rows_of(batches)), write)


def _compared_singly(contexts: DataFrame, min_bytes: int) -> DataFrame:
    """The same for anchors with very many contexts, by grouping equal strings."""
    strings = (contexts.select("doc", "start", "bytes", F.explode(F.sequence(
                   F.lit(0), F.length("bytes") - min_bytes)).alias("at"))
               .select("doc", (F.col("start") + F.col("at")).alias("start"),
                       F.substring("bytes", F.col("at") + 1, F.lit(min_bytes)).alias("string")))
    first = strings.groupBy("string").agg(F.min("doc").alias("first")).checkpoint()
    return (strings.join(first, "string").where("doc > first")
            .select("doc", "start", (F.col("start") + min_bytes).alias("stop")))


def _listed(column: pa.ListArray) -> list[np.ndarray]:
    """The structs of a column of lists: the row of each, then their fields."""
    return [pc.list_parent_indices(column).to_numpy(), *(f.to_numpy() for f in column.flatten().flatten())]


def _cut_contexts(ddl: str):
    """(doc, zipped, wanted) rows -> the wanted contexts' bytes."""
    write = batch_writer(ddl)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            docs, texts, wanted = batch.columns
            for row, group in groupby(zip(*(a.tolist() for a in _listed(wanted))), key=itemgetter(0)):
                doc, text = docs[row].as_py(), unpack.decompress(texts[row].as_py())
                for _, start, stop, anchor in group:
                    yield anchor, doc, start, text[start:stop]
    return lambda batches: in_chunks(cut(batches), write)


def _keep_rest(ddl: str):
    """(id, zipped, spans) rows -> sizes, merged spans and the bytes outside them."""
    write = batch_writer(ddl)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            ids, texts, spans = batch.columns
            row, start, stop = _listed(spans)
            order = np.lexsort((start, row))
            row, start = row[order], start[order]
            stop = np.maximum.accumulate(row << 32 | stop[order]) - (row << 32)  # the furthest of a row so far
            row, start, stop = _merged(row, start, stop)
            bounds = np.searchsorted(row, np.arange(len(ids) + 1)).tolist()
            start, stop = start.tolist(), stop.tolist()
            for row_id, zipped, first, last in zip(ids, texts, bounds, bounds[1:]):
                text, begins, ends = unpack.decompress(zipped.as_py()), start[first:last], stop[first:last]
                yield (row_id.as_py(), len(text), [{"start": a, "stop": b} for a, b in zip(begins, ends)],
                       b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])))
    return lambda batches: in_chunks(cut(batches), write, 200)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50,
                    hot_contexts: int = HOT_CONTEXTS) -> DataFrame:
    """(id, n_bytes, spans, kept): each text's bytes outside the ``spans`` of repeats.

    A byte is a repeat if it lies in a string of ``min_bytes`` bytes (32 to 250) that also
    starts in a document with a lower id.  Texts are read as UTF-8, and a cut may fall
    inside a character.  NULL is an empty text.  Rows that share an id, or have none (these
    come first), follow one another in order of a hash of their texts and count as separate
    documents.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows, _ = numbered(docs, id_col, text_col)
    ranges = range_count(docs)
    packed = rows.select("doc", "text").mapInArrow(_pack_contexts(min_bytes, ranges), PACKED)
    found = written(by_range(packed, ranges).mapInArrow(_compare_contexts(min_bytes), FOUND), "repeated_bytes")
    wanted = (found.where("anchor IS NOT NULL").groupBy("doc")
              .agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("wanted")))
    contexts = written(zipped(rows.select("doc", "id", "text")).join(wanted, "doc").select("doc", "zipped", "wanted").mapInArrow(
        _cut_contexts(CONTEXTS), CONTEXTS), "byte_contexts")
    hot = contexts.groupBy("anchor").count().where(F.col("count") > hot_contexts).select("anchor").checkpoint()
    spans = found.where("anchor IS NULL").select("doc", "start", "stop")
    if not hot.isEmpty():
        spans = spans.union(_compared_singly(contexts.join(hot, "anchor", "left_semi"), min_bytes))
        contexts = contexts.join(hot, "anchor", "left_anti")
    indexed = (contexts.repartition(ranges, "anchor").sortWithinPartitions("anchor")
               .mapInArrow(_index_contexts(min_bytes), "doc long, start int, stop int"))
    spans = spans.union(indexed).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    ddl = (f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, n_bytes long, "
           "spans array<struct<start:int,stop:int>>, kept binary")
    return zipped(rows.select("doc", "id", "text")).join(spans, "doc", "left").select("id", "zipped", "spans").mapInArrow(_keep_rest(ddl), ddl)
