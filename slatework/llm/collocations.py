"""Words that go together, found by best-first growth of phrases.

1. *Counts.*  Each block of documents counts its distinct sequences of three words;
   a phrase's count is the sum over the words that may follow it.  The blocks' counts
   meet by hash of the first two words.
2. *Bounds.*  A phrase can't score above its count over that of its first word, and
   neither can any phrase that it grows into.
3. *Search.*  The phrases with the best bounds are grown and scored first.  Where
   fewer than the wanted number reach a language's threshold, it is lowered and the
   search goes on; once enough do, no phrase left can be among them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from slatework.llm.ranges import blocks, by_range, range_count
from slatework.session import ensure_checkpoint_dir, written

SCALE = 1_000_000  # the highest score
_KIND = np.zeros(256, np.uint8)  # 0: in a word, 1: between words, 2: between pieces
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
PACKED = "range int, lang string, words array<binary>, records array<int>"
COUNTED = "lang string, size int, phrase string, a long, prefix long"


def _words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, each word's number from 1, the piece it is in)."""
    data = np.frombuffer(b"\n".join((t.as_py() or "").encode("utf-8", "surrogatepass") for t in texts), np.uint8)
    kind = _KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])]).dictionary_encode()
    pieces = np.cumsum(kind == 2, dtype=np.int32)[starts]
    return words.dictionary, words.indices.to_numpy().astype(np.int64) + 1, pieces


def _summed(records: np.ndarray, words: int) -> np.ndarray:
    """Distinct (first, second, third) columns, in order, with their counts added up."""
    if not records.shape[1]:
        return records
    _, pair = np.unique(records[0] * (words + 1) + records[1], return_inverse=True)
    key = pair * (words + 1) + records[2]
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    return np.vstack([records[:3, order[starts]], np.add.reduceat(records[3, order], starts)])


def _pack_counts(ranges: int):
    """(lang, text) rows -> the counts of each block and language, by range."""
    def pack(table: pa.Table) -> Iterator[tuple]:
        for lang in table.column("lang").unique().to_pylist():
            vocabulary, first, piece = _words(table.filter(pc.equal(table.column("lang"), lang)).column("text"))
            if not len(first):
                continue
            second = np.append(np.where(piece[1:] == piece[:-1], first[1:], 0), 0)
            third = np.where(second > 0, np.append(second[1:], 0), 0)
            phrases = np.vstack([first, second, third, np.ones_like(first)])[:, second > 0]
            used = np.arange(1, len(vocabulary) + 1)
            single = np.vstack([used, used * 0, used * 0, np.bincount(first)[1:]])
            records = np.hstack([single, _summed(phrases, len(vocabulary))])
            code = np.append([0], np.fromiter(map(zlib.crc32, vocabulary.to_pylist()), np.int64, len(vocabulary)))
            at = (code[records[0]] * 31 + (code[records[1]] >> 3)) % 2_147_483_647 % ranges
            records = records[:, np.argsort(at, kind="stable")]
            cuts = np.cumsum(np.bincount(at, minlength=ranges))
            for number, part in enumerate(np.split(records, cuts[:-1], axis=1)):
                if part.shape[1]:
                    own, coded = np.unique(np.append([0], part[:3]), return_inverse=True)
                    flat = np.append(coded[1:], part[3]).astype(np.int32)
                    yield number, lang, vocabulary.take(pa.array(own[1:] - 1)), flat

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            for number, lang, words, flat in pack(table):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), pa.array([lang]),
                     pa.ListArray.from_arrays([0, len(words)], words),
                     pa.ListArray.from_arrays([0, len(flat)], pa.array(flat))],
                    names=["range", "lang", "words", "records"])
    return run


def _add_counts(min_count: int):
    """One range's packed counts -> its phrases of one to three words with ``min_count``
    or more, and as a phrase of no words the number of all."""
    def phrases(lang: str, words: list[pa.Array], packed: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        distinct = pa.concat_arrays(words).dictionary_encode()
        number = np.append([0], distinct.indices.to_numpy().astype(np.int64) + 1)
        parts, base = [], 0
        for own, flat in zip(words, packed):
            part = flat.reshape(4, -1).astype(np.int64)
            part[:3] = number[np.where(part[:3] > 0, part[:3] + base, 0)]
            parts.append(part)
            base += len(own)
        found = _summed(np.hstack(parts), len(distinct.dictionary))
        single = found[:, found[1] == 0]
        triples = found[:, found[1] > 0]
        starts = np.flatnonzero((np.diff(triples[0], prepend=-1) != 0) | (np.diff(triples[1], prepend=-1) != 0))
        pairs = triples[:, starts]
        if len(starts):
            pairs[3] = np.add.reduceat(triples[3], starts)
        before = np.repeat(pairs[3], np.diff(np.append(starts, triples.shape[1])))
        text = distinct.dictionary.cast(pa.string())
        total = pa.array([int(single[3].sum())], pa.int64())
        groups = [(0, pa.array([""]), total, pa.nulls(1, pa.int64()))]
        for size, rows, prefix in ((1, single, None), (2, pairs, None), (3, triples, before)):
            kept = rows[3] >= min_count
            if size == 3:
                kept &= rows[2] > 0
            own = [text.take(pa.array(rows[i, kept] - 1)) for i in range(size)]
            groups.append((size, pc.binary_join_element_wise(*own, " ") if size > 1 else own[0], pa.array(rows[3, kept]),
                           pa.nulls(int(kept.sum()), pa.int64()) if prefix is None else pa.array(prefix[kept])))
        for size, phrase, a, prefix in groups:
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrase), pa.string()), pa.array(np.full(len(phrase), size, np.int32)),
                 phrase, a, prefix], names=["lang", "size", "phrase", "a", "prefix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packed = defaultdict(list), defaultdict(list)
        for batch in batches:
            for i, lang in enumerate(batch.column(1).to_pylist()):
                words[lang].append(batch.column(2)[i].values)
                packed[lang].append(batch.column(3)[i].values.to_numpy())
        for lang in words:
            yield from phrases(lang, words[lang], packed[lang])
    return run


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10) -> DataFrame:
    """(lang, size, phrase, a, prefix): phrases of up to three words that occur
    ``min_count`` times or more; ``prefix`` counts the first two of three words.
    Size 0 has parts of the number of all words."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    ranges = range_count(docs)
    packed = texts.mapInArrow(_pack_counts(ranges), PACKED)
    return by_range(packed, ranges).mapInArrow(_add_counts(min_count), COUNTED)


def _score(a: str, l: str, r: str) -> Column:
    """``SCALE`` a² / (l r), rounded down; exact for counts of up to 14 digits."""
    a, l, r = (f"cast({c} AS decimal(14))" for c in (a, l, r))
    return F.expr(f"cast({SCALE} AS decimal(7)) * {a} * {a} div ({l} * {r})")


def _thresholds(bands: dict[str, dict[int, int]], wanted: int) -> dict[str, int]:
    """Per language the highest power of two (or 0) that ``wanted`` phrases' bounds reach."""
    least = {}
    for lang, counts in bands.items():
        total = 0
        for band in sorted(counts, reverse=True):
            total += counts[band]
            least[lang] = 2**band
            if total >= wanted:
                break
        else:
            least[lang] = 0
    return least


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = 2000,
                 min_count: int = 10, inside_percent: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much they belong together.

    Words are runs without spaces and tabs, with A to Z lower-cased; no phrase goes
    over a line's end or one of ``.,;:!?``.  A phrase that occurs ``a`` times is cut
    where its parts, which occur ``l`` and ``r`` times, give the lowest ``score``
    (1,000,000 if they never occur apart).  Phrases that stand in a longer one in
    ``inside_percent`` of cases or more are left out.  ``n`` counts all words.

    Ties are settled by ``a``, then by the phrase's bytes.  NULL texts are empty, a NULL
    language is ``und``, repeated rows count each time, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = written(phrase_counts(docs, text_col, lang_col, min_count), "phrase_counts")
    total = counts.where("size = 0").groupBy("lang").agg(F.sum("a").alias("n"))
    words = counts.where("size = 1").select("lang", F.col("phrase").alias("word"), F.col("a").alias("uses"))
    pairs, triples = (counts.where(F.col("size") == size) for size in (2, 3))

    def uses(word: Column | str, name: str) -> DataFrame:
        return words.select("lang", F.col("word").alias(word), F.col("uses").alias(name))
    last, rest = F.substring_index("phrase", " ", -1), F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    first_two = F.substring_index("phrase", " ", 2)
    grown = written(pairs.withColumn("first", F.substring_index("phrase", " ", 1)).join(uses("first", "l"), ["lang", "first"])
                    .select("lang", "phrase", "a", "l", F.expr(f"{SCALE} * a div l").alias("bound")), "grown_phrases")
    longer = (triples.select("lang", "a", F.explode(F.array(first_two, rest)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    bands = defaultdict(dict)  # at most 20 per language
    for r in grown.groupBy("lang", F.floor(F.log2(F.greatest("bound", F.lit(1)))).alias("band")).count().collect():
        bands[r.lang][r.band] = r["count"]

    wanted = 2 * top
    least = _thresholds(bands, wanted)
    while least:
        limits = docs.sparkSession.createDataFrame(list(least.items()), "lang string, least long")
        frontier = grown.join(F.broadcast(limits), "lang").where("bound >= least")
        two = (frontier.withColumn("last", last).join(uses("last", "r"), ["lang", "last"])
               .withColumn("score", _score("a", "l", "r")).where("score >= least")
               .join(longer, ["lang", "phrase"], "left")
               .where(f"longer IS NULL OR 100 * longer < {inside_percent} * a"))
        three = (triples.withColumn("first_two", first_two)
                 .join(frontier.select("lang", F.col("phrase").alias("first_two"), F.col("l").alias("l1"), "least"),
                       ["lang", "first_two"])
                 .withColumn("last", last).join(uses("last", "r2"), ["lang", "last"])
                 .withColumn("rest", rest)
                 .join(pairs.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r1")), ["lang", "rest"])
                 .withColumn("cut", F.least(F.struct(_score("a", "l1", "r1").alias("score"), F.lit(1).alias("k"),
                                                     F.col("l1").alias("l"), F.col("r1").alias("r")),
                                            F.struct(_score("a", "prefix", "r2").alias("score"), F.lit(2).alias("k"),
                                                     F.col("prefix").alias("l"), F.col("r2").alias("r"))))
                 .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "least").where("score >= least"))
        found = two.select(three.columns).union(three).checkpoint()
        enough = {r.lang for r in found.groupBy("lang").count().where(F.col("count") >= top).collect()}
        wanted *= 8
        lower = _thresholds(bands, wanted)
        if all(lang in enough or not least[lang] for lang in least):
            break
        least = {lang: least[lang] if lang in enough else lower[lang] for lang in least}
    else:
        found = docs.sparkSession.createDataFrame([], "lang string, phrase string, a long, l long, r long, score long")
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (found.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
