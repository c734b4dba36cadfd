"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it kept: rules and a classifier drop poor
documents, near-duplicates shrink to one document each, and the rest is packed
into sequences of tokens.  :func:`run` writes every stage's documents to the
shared work folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrelay.llm import near_duplicates, packing, quality_classifier, quality_rules
from sparkrelay.llm.bpe import default_vocabulary
from sparkrelay.llm.corpus import bound_batches, read_corpus, written
from sparkrelay.session import prepare


def _start(spark: SparkSession) -> None:
    prepare(spark)
    bound_batches(spark)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on hosts of good standing."""
    _start(spark)
    documents = written(quality_rules.measured(docs), "measured")  # read twice: for hosts, then for documents
    kept = quality_rules.judged(documents, quality_rules.failed_hosts(documents)).filter("rules.kept")
    return kept.select(docs.columns)


def keep_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, calls good."""
    _start(spark)
    labels = read_corpus(spark, sf_dir, "labels").selectExpr("doc_id", "quality as label")
    scored = quality_classifier.score_quality(docs, labels)
    return scored.filter(scored.score >= quality_classifier.THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: one with the least id."""
    _start(spark)
    return near_duplicates.one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences that hold every token of the documents."""
    _start(spark)
    return packing.pack_texts(docs, default_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_quality),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the pieces of the packed sequences."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
