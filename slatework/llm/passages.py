"""Passages that repeat across documents, found by collinear chaining.

1. *Seeds.*  Every document gives all its sequences of ``K`` words, so any two
   documents that share a run of ``K`` words share a seed.
2. *Matches.*  Each seed is joined to its first occurrence in the corpus (lowest
   document id), never to all others, so a passage in very many documents gives
   one match per occurrence.  Where all seeds of ``min_words`` words lead to
   shorter excerpts, these words as a whole are joined to their first occurrence.
3. *Chains.*  The matches of two documents are chained in order: a Fenwick tree
   holds the best chain ending at or before each source position, and gaps cost.
4. *Alignment.*  Both texts are read again around each chain and aligned word by
   word; stretches of at least ``min_words`` words with ``min_match`` of them
   equal are the repeated passages.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatework.llm.batches import batch_writer, in_chunks, rows_of
from slatework.llm.ranges import blocks, by_range, numbered
from slatework.operators.relational import join_to_written
from slatework.session import ensure_checkpoint_dir, written

K = 5
SEEDED_BYTES = 8 << 20  # text whose seeds are packed together
HASHED_BYTES = 1 << 20  # text whose seeds are hashed at once
RANGE_BYTES = 16 << 20  # text for which there is one range of seeds, which a task holds whole
SHARES = 16  # of a range's seeds, matched one after the other
JOINED = 16  # words from one match to the next on a diagonal that still make one run
GAP_COST = 0.25
SHORT = 12  # words up to which a chain's only run is tested before texts are compared
WORD = re.compile(rb"[^ \t\n\v\f\r]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with ASCII letters lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def seeds_of(codes: np.ndarray, sizes: np.ndarray, step: int = 25) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, documents, positions) of the ``K``-word sequences of documents.

    The documents' words follow one another in ``codes``, and ``sizes`` has the words
    of each.  Where a few words repeat without end, all diagonals show the same words,
    so there one sequence in ``step`` is enough.
    """
    n = max(0, len(codes) - K + 1)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    inside = doc[:n] == doc[K - 1:]
    codes = (codes + np.uint64(1)) * _MULTIPLIER
    mixed = np.zeros(n, np.uint64)
    for i in range(K):
        mixed = (mixed ^ codes[i:i + n]) * _MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    lag = np.zeros(n, np.int32)  # words since the same sequence before, if under ``step``
    for words in range(min(step, n) - 1, 0, -1):
        again = np.flatnonzero(mixed[words:] == mixed[:-words])
        lag[again[doc[again] == doc[again + words]] + words] = words
    lag[~inside] = 0
    at = np.arange(n)
    same_lag = at - np.maximum.accumulate(np.where(np.diff(lag, prepend=-1) != 0, at, 0))
    kept = np.flatnonzero(inside & ~((lag > 0) & (same_lag >= step) & (same_lag % step != 0)))
    return mixed[kept], doc[kept], (kept - (np.cumsum(sizes) - sizes)[doc[kept]]).astype(np.int32)


def _pack_seeds(step: int, ranges: int):
    """(doc, text) rows -> each block's seeds by range of their hashes.

    A range has its seeds in order of their places, so that these take a byte or two.
    """
    def seeds(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The seeds' hashes, rows and positions, range by range, and where each range starts and ends."""
        codes = [np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
                 for words in (words_of(t.as_py()) for t in table.column("text"))]
        seed, doc, pos = seeds_of(np.concatenate(codes), np.array(list(map(len, codes))), step)
        number = ((seed >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.min_scalar_type(ranges))
        order = np.argsort(number, kind="stable")
        edges = np.append(0, np.cumsum(np.bincount(number, minlength=ranges)))
        return seed[order].astype(np.uint32), doc[order].astype(np.int32), pos[order], edges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for table in blocks(batches, SEEDED_BYTES):
            ids, rows, found = table.column("doc").to_numpy(), 0, []
            for some in blocks(table.to_batches(), HASHED_BYTES):
                seed, row, pos, edges = seeds(some)
                found.append((seed, row + np.int32(rows), pos, edges.tolist()))
                rows += len(some)
            for number in range(ranges):
                # Only one range's seeds are copied at a time.
                seed, row, pos = (np.concatenate([part[i][part[3][number]:part[3][number + 1]] for part in found])
                                  for i in range(3))
                if len(seed):
                    new = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                    data = seed.tobytes() + np.diff(pos, prepend=np.int32(0)).tobytes()
                    counts = np.diff(np.append(new, len(seed))).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number], pa.int32()),
                         pa.ListArray.from_arrays([0, len(new)], pa.array(ids[row[new]])),
                         pa.ListArray.from_arrays([0, len(new)], pa.array(counts)),
                         pa.array([pack.compress(data)], pa.binary())], names=["range", "docs", "numbers", "data"])
    return run


def _match_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range's seeds -> each one outside the first document that has it, with that
    document and the seed's first position there."""
    unpack, docs, seeds, places = zstandard.ZstdDecompressor(), [], [], []
    for batch in batches:
        for i, data in enumerate(batch.column(3).to_pylist()):
            docs.append(np.repeat(*(batch.column(c)[i].values.to_numpy() for c in (1, 2))))
            seed, steps = np.frombuffer(unpack.decompress(data), np.int32).reshape(2, -1)
            seeds.append(seed)
            places.append(np.cumsum(steps, dtype=np.int32))
    if not docs:
        return
    doc, seed, pos = (np.concatenate(parts) for parts in (docs, seeds, places))
    del docs, seeds, places
    # Where most texts have copies all seeds match, so they are sorted and matched a share at a time.
    for share in range(SHARES):
        at = np.flatnonzero(seed % SHARES == share)
        here, there = _first_and_later(doc[at], seed[at], pos[at])
        for start in range(0, len(here), 50_000):
            a, b = at[here[start:start + 50_000]], at[there[start:start + 50_000]]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (doc[a], doc[b], pos[a], pos[b])],
                                             names=["id", "source", "pos", "source_pos"])


def _first_and_later(doc: np.ndarray, seed: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds outside the first document that has them, and for each its first place there."""
    order = np.argsort(seed)
    same = seed[order[1:]] == seed[order[:-1]]
    order = order[(np.append(same, False) | np.append(False, same))[:len(order)]]  # seeds that occur again
    order = order[np.lexsort((pos[order], doc[order], seed[order]))]
    starts = np.append(True, seed[order[1:]] != seed[order[:-1]])[:len(order)]
    first = order[np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))]
    other = doc[order] != doc[first]
    return order[other], first[other]


def runs_of(doc: np.ndarray, source: np.ndarray, pos: np.ndarray, source_pos: np.ndarray,
            words: int = K) -> list[np.ndarray]:
    """Matches of ``words`` words merged to runs (doc, source, start, source start, words).

    Matches of two documents on one diagonal that touch make one run.  The runs are in
    order of these columns.
    """
    shift = pos - source_pos
    order = np.lexsort((pos, shift, source, doc))
    doc, source, pos, shift = doc[order], source[order], pos[order], shift[order]
    first = np.flatnonzero(np.append(True, _changes(doc, source, shift) | (np.diff(pos) > words + JOINED)))
    last = np.append(first[1:], len(pos)) - 1
    runs = doc[first], source[first], pos[first], pos[first] - shift[first], pos[last] - pos[first] + words
    order = np.lexsort(runs[3::-1])
    return [column[order] for column in runs]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row but the first differs from the one before it."""
    return np.any([column[1:] != column[:-1] for column in columns], axis=0)


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int, int]]]:
    """Chains of the seed matches (position, source position) of two documents."""
    pos, source_pos = np.array(matches).T
    same = np.zeros(len(pos), np.int64)
    return chained_runs(list(zip(*(column.tolist() for column in runs_of(same, same, pos, source_pos)[2:]))))


def chained_runs(runs: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Chains of two documents' runs (start, source start, words), which are in order.

    A chain's score is its words less ``GAP_COST`` for each word skipped on either
    side, and each run belongs to one chain.
    """
    ends = sorted({y + n for _, y, n in runs})
    tree = [(-1e18, -1)] * (len(ends) + 1)  # best (score + cost of its end, run) by source end
    score, before = [0.0] * len(runs), [-1] * len(runs)
    waiting = sorted(range(len(runs)), key=lambda i: runs[i][0] + runs[i][2])
    done = 0
    for i, (x, y, n) in enumerate(runs):
        while runs[waiting[done]][0] + runs[waiting[done]][2] <= x:
            j = waiting[done]
            end_x, end_y = runs[j][0] + runs[j][2], runs[j][1] + runs[j][2]
            entry, at = (score[j] + GAP_COST * (end_x + end_y), j), bisect_left(ends, end_y) + 1
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
            done += 1
        best, at = (-1e18, -1), bisect_left(ends, y + 1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x + y)
        score[i] = n + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
    found, used = [], set()
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(runs[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def hidden_windows(doc: np.ndarray, source: np.ndarray, pos: np.ndarray, shift: np.ndarray,
                   min_words: int, min_match: float) -> list[tuple[int, int, int]]:
    """Ranges (doc, start, end) of places where ``min_words`` words start that shorter excerpts may hide.

    All seeds of such a window have matches (source, position, position less
    source position), but no source has enough of the window to be a passage.  A
    document from which these words could have come has the same matches there.
    """
    order = np.lexsort((pos, doc))
    doc, source, pos, shift = doc[order], source[order], pos[order], shift[order]
    gap = np.diff(pos)
    breaks = _changes(doc) | ((gap > 1) & (gap != max(1, min_words // 2)))  # seeds are that sparse in endless repeats
    starts = np.flatnonzero(np.append(True, breaks))
    ends = np.append(starts[1:], len(pos))
    found = []
    for i in np.flatnonzero(pos[ends - 1] + K - pos[starts] >= min_words).tolist():
        start, end = int(starts[i]), int(ends[i])
        lo, windows = int(pos[start]), int(pos[end - 1]) + K - int(pos[start]) - min_words + 1
        held = np.zeros(windows, bool)
        by_source = start + np.lexsort((pos[start:end], shift[start:end], source[start:end]))
        so, sh, at = source[by_source], shift[by_source], pos[by_source]
        cuts = np.flatnonzero((np.diff(so) != 0) | (np.diff(sh) != 0) | (np.diff(at) > min_words)) + 1
        edges = np.concatenate(([0], cuts, [len(at)]))
        for i in np.flatnonzero(np.diff(edges) * K >= min_match * min_words).tolist():
            seeds = at[edges[i]:edges[i + 1]] - lo
            first = int(seeds[0])
            equal = np.zeros(int(seeds[-1]) + K - first, bool)
            for k in range(K):
                equal[seeds - first + k] = True
            total = np.concatenate(([0], np.cumsum(equal)))
            enough = ((total[min_words:] - total[:-min_words] >= min_match * min_words - 1e-9)
                      & equal[:len(equal) - min_words + 1] & equal[min_words - 1:]) if len(equal) >= min_words else equal[:0]
            held[first:first + len(enough)] |= enough
        turns = np.flatnonzero(np.diff(np.concatenate(([0], (~held).astype(np.int8), [0]))))
        found += [(int(doc[start]), lo + x, lo + y) for x, y in zip(turns[::2].tolist(), turns[1::2].tolist())]
    return found


def _whole_documents(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[list[np.ndarray]]:
    """The columns of rows sorted by document, in parts of about ``rows`` that end where a document ends."""
    held, least = [], rows
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least:
            table = pa.Table.from_batches(held)
            doc = table.column(0).to_numpy()
            end = int(np.searchsorted(doc, doc[-1]))
            if end:
                yield [column.to_numpy().astype(np.int64) for column in table.slice(0, end).columns]
            held = table.slice(end).to_batches()
            least = max(rows, 2 * (len(table) - end))
    if sum(map(len, held)):
        yield [column.to_numpy().astype(np.int64) for column in pa.Table.from_batches(held).columns]


def _chain_pairs(ddl: str, words: int = K, hidden: tuple[int, float] | None = None):
    """Matches of ``words`` words sorted by id -> one row per chain, its runs flattened.

    With ``hidden``, the least words and share of equal ones, a document's hidden
    windows follow as rows without a source.
    """
    write = batch_writer(ddl)
    schema = write([]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in _whole_documents(batches):
            doc, source, *runs = runs_of(*matches, words)
            runs = np.stack(runs, axis=1).astype(np.int32)
            starts = np.flatnonzero(np.append(True, _changes(doc, source)))
            sizes = np.diff(np.append(starts, len(doc)))
            alone = starts[sizes == 1]  # most pairs of documents have a single run
            offsets = np.arange(len(alone) + 1, dtype=np.int32) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[alone]), pa.array(source[alone]),
                 pa.ListArray.from_arrays(offsets, runs[alone].ravel(), type=schema.field("runs").type)], schema=schema)
            rows = ((int(doc[i]), int(source[i]), [v for part in chain for v in part])
                    for i, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist())
                    for chain in chained_runs(list(map(tuple, runs[i:i + n].tolist()))))
            yield from in_chunks(rows, write)
            if hidden:
                doc, source, pos, source_pos = matches
                windows = hidden_windows(doc, source, pos, pos - source_pos, *hidden)
                yield from in_chunks(((doc, None, [lo, hi]) for doc, lo, hi in windows), write)
    return run


def _hash_windows(min_words: int):
    """(doc, codes, lo, hi) rows -> a hash of the ``min_words`` words from each place in [lo, hi)."""
    back = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo, hi = (batch.column(c).to_numpy().tolist() for c in ("lo", "hi"))
            for words, start, end in _texts_of(batch):
                for i in range(start, end):
                    part = (words[lo[i]:hi[i] + min_words - 1].astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
                    part ^= part >> np.uint64(29)
                    power = np.full(len(part), _MULTIPLIER)
                    power[0] = 1
                    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * np.cumprod(power))))
                    unshift = np.full(hi[i] - lo[i], back)
                    unshift[0] = 1
                    code = (total[min_words:] - total[:-min_words]) * np.cumprod(unshift)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(code.view(np.int64)), pa.array(np.full(len(code), batch.column("doc")[i].as_py())),
                         pa.array(np.arange(lo[i], hi[i]), pa.int32())], names=["code", "doc", "pos"])
    return run


def align(a: np.ndarray, b: np.ndarray, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """For each word of ``a`` the word of ``b`` it is aligned to and equals, else -1.

    Runs are compared along their diagonal, the words before the first and
    after the last run too; the short gaps between runs by longest matching
    blocks.
    """
    to = np.full(len(a), -1)

    def diagonal(x0: int, x1: int, shift: int) -> None:
        x0, x1 = max(x0, 0, shift), min(x1, len(a), len(b) + shift)
        if x0 < x1:
            equal = x0 + (a[x0:x1] == b[x0 - shift:x1 - shift]).nonzero()[0]
            to[equal] = equal - shift

    start = 0
    for i, (x, y, n) in enumerate(runs):
        diagonal(start, x + n if i + 1 < len(runs) else len(a), x - y)
        if i + 1 < len(runs):
            start, next_y, _ = runs[i + 1]
            gap = SequenceMatcher(None, a[x + n:start].tolist(), b[y + n:next_y].tolist(), autojunk=False)
            for m in gap.get_matching_blocks():
                to[x + n + m.a:x + n + m.a + m.size] = np.arange(m.size) + y + n + m.b
    return to


def widest_alike(equal: np.ndarray, min_match: float) -> tuple[int, int]:
    """The longest stretch [start, end) that starts and ends with an equal word
    and has at least ``min_match`` of them; (0, 0) if no word is equal."""
    starts = np.flatnonzero(equal)
    if not len(starts):
        return 0, 0
    surplus = np.concatenate(([0], np.cumsum(equal))) - min_match * np.arange(len(equal) + 1)
    ends = starts + 1
    # Best surplus at or after each end: falling, so the last end that suffices is found by bisection.
    later = np.maximum.accumulate(surplus[ends][::-1])
    last = len(ends) - 1 - np.searchsorted(later, surplus[starts] - 1e-9)
    widest = np.argmax(ends[last] - starts)
    return int(starts[widest]), int(ends[last[widest]])


def alike_stretches(equal: np.ndarray, min_words: int, min_match: float) -> list[tuple[int, int]]:
    """Stretches [start, end) of at least ``min_words`` words with ``min_match`` of them equal.

    First those that score best when an unequal word costs as much as makes
    ``min_match`` equal words break even, which leaves out loose equal words
    around a passage.  Where that leaves less than ``min_words``, the widest
    stretch that still has ``min_match`` equal words counts.
    """
    found, at = [], 0
    for lo, hi in [*_best_scoring(equal, min_words, min_match), (len(equal), len(equal))]:
        open_parts = [(at, lo)]
        while open_parts:
            left, right = open_parts.pop()
            if np.count_nonzero(equal[left:right]) < min_match * min_words - 1e-9:
                continue
            start, end = widest_alike(equal[left:right], min_match)
            if end - start >= min_words:
                found.append((left + start, left + end))
                open_parts += [(left, left + start), (left + end, right)]
        if hi > lo:
            found.append((lo, hi))
        at = hi
    return sorted(found)


def _best_scoring(equal: np.ndarray, min_words: int, min_match: float) -> list[tuple[int, int]]:
    cost = min_match / (1 - min_match)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], equal.astype(np.int8), [0]))))
    found, start, end, total, best = [], 0, 0, 0.0, 0.0
    previous = None
    for lo, hi in [*zip(edges[::2].tolist(), edges[1::2].tolist()), (None, None)]:
        total -= cost * (lo - previous) if lo is not None and previous is not None else 0
        # Close the stretch once what follows can't be worth the gap.
        if lo is None or total <= 0 or best - total > cost * min_words * (1 - min_match):
            if end - start >= min_words:
                found.append((start, end))
            start, total, best = lo, 0.0, 0.0
        if lo is not None:
            total += hi - lo
            if total >= best:
                best, end = total, hi
            previous = hi
    return found


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, text) rows -> (doc, codes), the words as hashes of 16 bits, compressed."""
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        words = (words_of(t.as_py()) for t in batch.column("text"))
        codes = [pack.compress(np.fromiter(map(zlib.crc32, w), np.uint32, len(w)).astype(np.uint16).tobytes()) for w in words]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(codes, pa.binary())], names=["doc", "codes"])


def _texts_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, int]]:
    """Each run of rows of one document: its words' codes and the rows [start, end)."""
    doc, unpack = batch.column("doc").to_numpy(), zstandard.ZstdDecompressor()
    edges = [*np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1)).tolist(), len(doc)]
    for start, end in zip(edges, edges[1:]):
        yield np.frombuffer(unpack.decompress(batch.column("codes")[start].as_py()), np.uint16), start, end


def _sketch_sides(margin: int):
    """(doc, codes, chain, side, lo) rows -> two bits for each word around each chain's side.

    Past the ends of a text the bits differ by side, so that these count as unequal.
    """
    width = np.arange(2 * margin + SHORT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side, lo = batch.column("side").to_numpy(), batch.column("lo").to_numpy()
            bits = np.repeat((side * 3).astype(np.uint8)[:, None], len(width), axis=1)
            for words, start, end in _texts_of(batch):
                at = lo[start:end, None] - margin + width
                inside = (at >= 0) & (at < len(words))
                bits[start:end][inside] = words[at[inside]] & 3
            packed = np.packbits(np.stack([bits >> 1, bits & 1], axis=2).reshape(len(bits), -1), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("chain"), pa.array(map(bytes, packed), pa.binary())],
                                             names=["chain", "bits"])
    return run


def _alike_sketches(min_words: int, min_match: float):
    """Both sides' bits, one after the other -> the chains that may have a passage.

    If ``min_match`` of the words of a longer stretch are equal, some ``min_words`` in
    a row have at least ``min_match / (2 - min_match)`` equal ones.
    """
    least = min_words * min_match / (2 - min_match) - 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            pairs = len(rows) // 2
            held = rows.slice(2 * pairs).combine_chunks().to_batches()
            if pairs:
                bits = np.frombuffer(b"".join(rows.column("bits").to_pylist()[:2 * pairs]), np.uint8).reshape(pairs, 2, -1)
                unequal = np.unpackbits(bits[:, 0] ^ bits[:, 1], axis=1).reshape(pairs, -1, 2).any(axis=2)
                equal = np.cumsum(np.pad(~unequal, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
                alike = (equal[:, min_words:] - equal[:, :-min_words]).max(axis=1) >= least
                chain = rows.column("chain").to_numpy()[:2 * pairs:2][alike]
                yield pa.RecordBatch.from_arrays([pa.array(chain)], names=["chain"])
    return run


def _cut_slices(margin: int):
    """(doc, codes, chain, side, lo, hi, ...) rows -> the codes around each chain's side instead of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.maximum(batch.column("lo").to_numpy() - margin, 0)
            last = (batch.column("hi").to_numpy() + margin).tolist()
            slices = [words[first[i]:last[i]].tobytes() for words, *rows in _texts_of(batch) for i in range(*rows)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("chain", "side", "doc", "runs")), pa.array(first, pa.int32()),
                 pa.array(slices, pa.binary())], names=["chain", "side", "doc", "runs", "at", "words"])
    return run


def _align_pairs(min_words: int, min_match: float, ddl: str):
    """Both sides of each chain, one after the other -> the repeated passages in them."""
    write = batch_writer(ddl)

    def passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, doc, runs, at, words), (_, _, source, _, source_at, source_words) in zip(rows, rows):
            runs = [(x - at, y - source_at, n) for x, y, n in zip(*[iter(runs)] * 3)]
            to = align(*(np.frombuffer(side, np.uint16) for side in (words, source_words)), runs)
            for lo, hi in alike_stretches(to >= 0, min_words, min_match):
                there = to[lo:hi][to[lo:hi] >= 0]
                yield (doc, at + lo, at + hi, source, source_at + int(there.min()),
                       source_at + int(there.max()) + 1, len(there))
    return lambda batches: in_chunks(passages(rows_of(batches)), write)


def _sides(chained: DataFrame) -> DataFrame:
    """A row for each of the two documents of a chain, with the words [lo, hi) that it spans there."""
    def side(column: str, number: int, runs):
        return chained.select(F.col(column).alias("doc"), "chain", F.lit(number).alias("side"),
                              F.element_at("runs", number + 1).alias("lo"),
                              (F.element_at("runs", number - 3) + F.element_at("runs", -1)).alias("hi"), runs.alias("runs"))
    return side("id", 0, F.col("runs")).union(side("source", 1, F.lit(None)))


def _compare(codes: DataFrame, chained: DataFrame, min_words: int, min_match: float) -> DataFrame:
    """The repeated passages around chains; ``chained`` has (chain, id, source, runs).

    Most chains are a few common words that happen to meet.  Two bits a word are
    enough to tell that the words around these differ.
    """
    # A passage may go on beyond its last seed, but in ``min_words`` more words it has another
    # seed, or too few words that are equal; where words repeat without end, seeds are sparse.
    margin = 3 * min_words // 2
    short = (F.size("runs") == 3) & (F.element_at("runs", -1) <= SHORT)
    # Chains come first in these joins: matching rows of the second table are held in memory,
    # and a text that many others repeat has very many chains.
    sketches = (_sides(chained.where(short)).join(codes, "doc").select("doc", "codes", "chain", "side", "lo")
                .mapInArrow(_sketch_sides(margin), "chain long, bits binary"))
    alike = (sketches.repartition("chain").sortWithinPartitions("chain")
             .mapInArrow(_alike_sketches(min_words, min_match), "chain long"))
    likely = written(chained.where(~short).union(chained.join(alike, "chain", "left_semi")), "likely_chains")
    slices = (_sides(likely).join(codes, "doc")
              .mapInArrow(_cut_slices(margin), "chain long, side int, doc long, runs array<int>, at int, words binary"))
    ddl = "doc long, start int, end int, source long, source_start int, source_end int, n_equal int"
    return (slices.repartition("chain").sortWithinPartitions("chain", "side")
            .mapInArrow(_align_pairs(min_words, min_match, ddl), ddl))


def seed_ranges(texts: DataFrame) -> int:
    """As many ranges as keep each one's seeds small, however well the stored texts are compressed."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)


def _passages(texts: DataFrame, min_words: int, min_match: float) -> DataFrame:
    """(doc, text) rows -> (doc, start, end, source, source_start, source_end, n_equal)."""
    ranges = seed_ranges(texts)
    packed = texts.mapInArrow(_pack_seeds(max(1, min_words // 2), ranges),
                              "range int, docs array<long>, numbers array<int>, data binary")
    matches = by_range(packed, ranges).mapInArrow(_match_first, "id long, source long, pos int, source_pos int")
    ddl = "id long, source long, runs array<int>"
    chained = written(matches.repartition("id").sortWithinPartitions("id")
                      .mapInArrow(_chain_pairs(ddl, hidden=(min_words, min_match)), ddl)
                      .select(F.monotonically_increasing_id().alias("chain"), "*"), "chains")
    codes = written(texts.mapInArrow(_word_codes, "doc long, codes binary"), "word_codes")
    # Whole windows are joined to their first occurrence where single seeds lead to excerpts only.
    hidden = chained.where("source IS NULL").select(
        F.col("id").alias("doc"), F.get("runs", F.lit(0)).alias("lo"), F.get("runs", F.lit(1)).alias("hi"))
    windows = written(hidden.join(codes, "doc").select("doc", "codes", "lo", "hi")
                      .mapInArrow(_hash_windows(min_words), "code long, doc long, pos int"), "windows")
    first = (windows.groupBy("code").agg(F.min(F.struct("doc", "pos")).alias("first"), F.count(F.lit(1)).alias("uses"))
             .where("uses > 1").select("code", "first"))
    more = (join_to_written(windows, first, ["code"]).where("doc > first.doc")
            .select(F.col("doc").alias("id"), F.col("first.doc").alias("source"), "pos", F.col("first.pos").alias("source_pos")))
    unhidden = written(more.repartition("id").sortWithinPartitions("id").mapInArrow(_chain_pairs(ddl, min_words), ddl)
                       .select((-1 - F.monotonically_increasing_id()).alias("chain"), "*"), "chains")
    return _compare(codes, chained.where("source IS NOT NULL").union(unhidden), min_words, min_match).distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50, min_match: float = 0.8) -> DataFrame:
    """One row per passage that an earlier document (lower id) has too.

    Columns: the id, ``start`` and ``end`` in words, ``source_id``,
    ``source_start``, ``source_end`` and ``n_equal``, the equal words (one in
    65,536 others counts as equal too).  The first occurrence of a passage isn't
    listed, and neither are repeats inside one document.  A document may be listed
    with several sources whose spans overlap.  Passages with ``min_words`` unchanged
    words in a row are always found; an edited one may be missed if earlier documents
    than its source have all of its unchanged ``K``-word sequences in shorter excerpts.  NULL texts and texts of under ``K`` words have no passages.  Rows that
    share an id, or have none (these come first), are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows, by_id = numbered(docs, id_col, text_col)
    found = _passages(rows.select("doc", "text"), min_words, min_match)
    kind = docs.schema[id_col].dataType
    ids = F.col("doc").cast(kind), F.col("source").cast(kind)
    if not by_id:
        names = rows.select("doc", "id")
        found = found.join(names, "doc").join(names.select(F.col("doc").alias("source"), F.col("id").alias("other")), "source")
        ids = F.col("id"), F.col("other")
    return found.select(ids[0].alias(id_col), "start", "end", ids[1].alias("source_id"), "source_start", "source_end", "n_equal")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and the white space after them."""
    data = text.encode("utf-8", "surrogatepass")
    starts = [m.start() for m in WORD.finditer(data)] + [len(data)]
    kept, at = [], 0
    for lo, hi in sorted(spans):
        kept.append(data[at:max(at, starts[lo])])
        at = max(at, starts[hi])
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 50, min_match: float = 0.8) -> DataFrame:
    """``docs`` with every repeated passage cut out of all but its first document.

    All rows and columns stay; a text that only consisted of repeated passages
    becomes empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows, _ = numbered(docs, id_col, text_col)
    spans = (_passages(rows.select("doc", "text"), min_words, min_match)
             .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")).checkpoint())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index(text_col)
            texts = [without_spans(t.as_py(), [(s["start"], s["end"]) for s in spans.as_py()])
                     if t.is_valid and spans.is_valid else t.as_py()
                     for t, spans in zip(batch.column(at), batch.column(batch.num_columns - 1))]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])
    spare_name = "_".join(["spans", *docs.columns])  # longer than any column's name
    marked = rows.select("doc", "row").join(spans, "doc", "left").select("row.*", F.col("spans").alias(spare_name))
    return marked.mapInArrow(cut, docs.schema)
