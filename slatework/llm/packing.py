"""Packing tokenized documents into sequences of one length: concatenate and cut.

First pass: every partition tokenizes its documents and counts ids.  A prefix
sum over the partitions' totals, a few small rows each, then gives every document its
place in the one long row of all ids.  Second pass: that row is cut every
``length`` ids, and a document that crosses a cut gives a piece on each side.
Only the last sequence can be short.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slatework.llm.batches import batch_writer, in_chunks
from slatework.session import written

END_ID = 1
SPLIT = re.compile("[ \n]")
PLAIN = re.compile("([a-z]+)([.,]?)")
CACHED_WORDS = 1_000_000


class WordIds(dict):
    """Ids (little-endian 32-bit) of each space-separated word, found when first used.

    For a tokenizer that drops white space and never joins what it separates,
    a text's ids are those of its words in order.  Plain lower-case words skip
    the tokenizer's text handling and go to its model directly.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN.fullmatch(word.lower()) if word.isascii() else None:
            ids = [t.id for part in plain.groups() if part for t in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, SPLIT.split(text)))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """Read once in a worker process and kept between its tasks."""
    return WordIds(path)


def tokenize(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str,
             stretch: Column) -> DataFrame:
    """(part, run, stretch, before, id, n_ids, ids) for every document.

    A run is a row of documents in one partition with the same ``stretch``;
    ``before`` counts the run's ids ahead of the document's.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    ddl = f"part int, run int, stretch string, before long, id {id_type}, n_ids long, ids binary"
    write = batch_writer(ddl)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = TaskContext.get().partitionId(), word_ids(tokenizer_path)

        def rows() -> Iterator[tuple]:
            number, current, before = -1, None, 0
            for batch in batches:
                for doc, text, stretch_of in zip(*batch.columns):
                    if number < 0 or stretch_of.as_py() != current:
                        number, current, before = number + 1, stretch_of.as_py(), 0
                    ids = words.encode(text.as_py() or "") + end
                    yield part, number, current, before, doc.as_py(), len(ids) // 4, ids
                    before += len(ids) // 4
        try:
            yield from in_chunks(rows(), write, 500)
        finally:
            words.clear()  # the process goes on to other work, and would hold a few hundred MB of words meanwhile
    return docs.select(id_col, text_col, stretch.alias("stretch")).mapInArrow(run, ddl)


def stored_order() -> Column:
    """The ``stretch`` for documents read straight from a folder of files.

    Spark reads large files first; this brings back the order in which the files,
    and the blocks of each, were written.
    """
    name = F.input_file_name()
    number = F.lpad(F.regexp_extract(name, r"part-(\d+)[^/]*$", 1), 12, "0")
    return F.concat_ws(" ", number, name, F.lpad(F.input_file_block_start().cast("string"), 20, "0"))


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 2048, stretch: Column | None = None) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` ids.

    Per piece: the id column, ``start`` (ids of the document before it),
    ``length``, ``ids`` (binary, little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  A document's ids end with
    ``END_ID``, which is all that a NULL or empty text has.  Documents follow
    one another by ``stretch``, a string that neighbours in a partition have in
    common (such as ``stored_order()``), and else as the input's partitions hold
    them; repeated rows are packed each time they occur.
    """
    stretch = F.lit("") if stretch is None else stretch
    tokens = written(tokenize(docs, tokenizer_path, id_col, text_col, stretch), "tokens")
    earlier = W.orderBy("stretch", "part", "run").rowsBetween(W.unboundedPreceding, -1)
    # One row per partition of the input, or per file block read there.
    starts = (tokens.groupBy("stretch", "part", "run").agg(F.sum("n_ids").alias("n"))
              .select("part", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("run_start")))
    at = F.col("run_start") + F.col("before")

    def piece(sequence):
        first = F.greatest(sequence * length - F.col("at"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("at"), F.col("n_ids")) - first
        return F.struct(
            first.alias("start"), size.alias("length"),
            F.substring("ids", (first * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (F.col("at") + first - sequence * length).alias("offset"))
    pieces = F.transform(F.sequence(F.floor(F.col("at") / length),
                                    F.floor((F.col("at") + F.col("n_ids") - 1) / length)), piece)
    return (tokens.join(F.broadcast(starts), ["part", "run"]).withColumn("at", at)
            .select("id", "n_ids", F.explode(pieces).alias("p"))
            .select(F.col("id").alias(id_col), "p.start", "p.length", "p.ids",
                    F.col("n_ids").alias("doc_tokens"), "p.sequence_id", "p.offset"))


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """(sequence_id, ids, n_ids): whole sequences, the last one padded at its end."""
    pad = F.lit(np.array([pad_id], "<u4").tobytes())
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("p"), F.sum("length").alias("n_ids"))
    ids = F.aggregate("p", F.lit(b""), lambda a, p: F.concat(a, p["ids"]))
    return joined.select("sequence_id", F.rpad(ids, F.lit(4 * length), pad).alias("ids"), "n_ids")
