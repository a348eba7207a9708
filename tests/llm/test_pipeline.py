"""The corpus pipeline from documents to token ids."""

import os

import corpus_pipeline


def test_stages_follow_each_other(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables_dir).checkpoint()
        assert after.columns == names and 0 < after.count() <= docs.count(), name
        docs = after
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir)
    assert encoded.count() == docs.count() and encoded.where("not exact").isEmpty()
