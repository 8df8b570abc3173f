"""The text operations applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatework.llm import (byte_repeats, collocations, mixing, near_dedup, packing, passages, quality_model,
                           quality_rules, sharding, toxicity)
from slatework.sources.tables import read_table


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"),
                                      shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place when sources are mixed by the root of their size."""
    placed = mixing.mix(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    return placed.select("row.doc_id", *[c for c in placed.columns if c != "row"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def _scored(docs: DataFrame, scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _fold(3) == 1
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic", ~held_out))
    return _scored(docs, toxicity.score(docs, model), held_out, 0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _fold(5) == 0
    forest = quality_model.fit(toxicity.labelled_sample(docs, labels, "quality", ~held_out))
    return _scored(docs, quality_model.score(docs, forest), held_out, 0.3)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    rows = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
                       quality_rules.passes(quality_rules.FULL).alias("kept"), "failed")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of every document in training sequences of 2,048 ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), _tokenizer(), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shuffled shards of equally many rows."""
    placed = sharding.shuffled_shards(read_table(spark, data_dir, "documents"), shards=24)
    text = F.coalesce("row.text", F.lit(""))
    return placed.select("row.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    rest = byte_repeats.without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.stop - s.start)
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
