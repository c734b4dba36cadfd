import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F
from small_corpora import frame

from sparkrelay.llm.exact_copies import directory, exact_copies


def expected(rows):
    """Plain grouping of ``(doc_id, text)`` rows."""
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    return sorted((i, min(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)


def found(df):
    rows = df.collect()
    assert sum(r.kept for r in rows) == len({(r.keep_id, r.text_sha256) for r in rows})
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    return sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows)


def test_copies_differ_in_white_space_only(spark, odd_texts):
    texts = odd_texts + ["a b", "a\t\n b", " a b", "a b", "A b", " ", "\n\n"]
    assert found(exact_copies(frame(spark, texts))) == expected(list(enumerate(texts)))


def test_a_text_that_overfills_its_bucket_spreads_over_pages(spark):
    texts = [f"text {i % 40}" if i % 3 else "the same text again" for i in range(600)]
    assert found(exact_copies(frame(spark, texts), capacity=300)) == expected(list(enumerate(texts)))


def test_texts_with_the_same_hash_stay_apart(spark):
    texts = [f"{i % 7} {i % 5}" for i in range(100)]
    for capacity in (1 << 20, 200):
        copies = exact_copies(frame(spark, texts), key=F.length("text").cast("long"), capacity=capacity)
        assert found(copies) == expected(list(enumerate(texts)))


def test_repeated_rows_null_ids_and_empty_tables(spark, odd_docs, no_docs):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    out = exact_copies(rows).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in out) == [
        (0, 2, False), (0, 2, True), (1, 3, False), (1, 3, False), (1, 3, True)]
    assert exact_copies(odd_docs).count() == odd_docs.count()
    assert exact_copies(no_docs).collect() == []


def test_the_directory_splits_overfull_buckets():
    assert directory({0: 5, 9: 5}, 10, depth=4) == [(0, 16, 0, 1)]
    assert directory({0: 5, 1: 5, 9: 25}, 9, depth=4) == [(0, 1, 0, 1), (1, 2, 1, 1), (2, 4, 2, 1), (4, 8, 3, 1), (8, 16, 4, 3)]
    assert directory({}, 10, depth=4) == [(0, 16, 0, 1)]
