import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
        assert 0 < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.pack(spark, docs, sf001)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}


def test_stages_on_odd_and_empty_tables(spark, sf001, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, sf001).count() == 0, name
        stage(spark, odd_docs, sf001).collect()
