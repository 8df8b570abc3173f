"""The stages of the corpus pipeline, one after another."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_documents_in_sequences(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, f"{data_root}/odd").checkpoint()
        assert docs_after.columns == docs.columns, name
        left = {r.doc_id for r in docs_after.select("doc_id").collect()}
        assert left <= ids and len(left) > 600, name
        docs, ids = docs_after, left
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/odd")
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == ids


def test_packing_follows_the_stored_order(spark, data_root, scratch_dir):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").dropDuplicates(["doc_id"])
    # Files that grow in size, which Spark reads last to first.
    ordered = docs.where("doc_id is not null").withColumn("file", F.floor(F.log2(F.col("doc_id") + 1)).cast("int"))
    for file in sorted(r.file for r in ordered.select("file").distinct().collect()):
        (ordered.where(F.col("file") == file).drop("file").coalesce(1).sortWithinPartitions("doc_id")
         .write.parquet(f"{scratch_dir}/docs/part={file:03d}"))
    stored = spark.read.parquet(f"{scratch_dir}/docs").drop("part")
    pieces = corpus_pipeline.pack_sequences(spark, stored, scratch_dir).orderBy("sequence_id", "offset").collect()
    ids = [r.doc_id for r in pieces]
    assert ids == sorted(ids) and len(set(ids)) == ordered.count()
