import random
import re

from pyspark.sql import functions as F

from sparkrelay.llm import licenses, quality_classifier, quality_rules, sharding, toxicity
from sparkrelay.llm.factorization import Fitting



def measures(text):
    """The figures of the quality rules, worked out word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    at = {}
    for i in range(len(words) - 2):
        at.setdefault(tuple(words[i:i + 3]), []).append(i)
    again = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def test_rules_equal_a_count_by_hand(odd_docs, no_docs, odd_texts):
    rows = quality_rules.measured(odd_docs).select("doc_id", "rules.*").collect()
    assert len(rows) == len(odd_texts) + 1 and quality_rules.measured(no_docs).count() == 0
    for r in rows:
        assert tuple(r)[1:6] == measures(odd_texts[r.doc_id]), r.doc_id


def test_a_failing_host_loses_its_weaker_documents_only(spark):
    good = " ".join(f"word{i}" for i in range(80))
    weak = good + " ###" * 12
    rows = [(i, weak, "bad") for i in range(300)] + [(300, good, "bad"), (301, weak, "fine"), (302, weak, None)]
    rows += [(400 + i, good, "fine") for i in range(200)] + [(700 + i, good, None) for i in range(200)]
    docs = quality_rules.measured(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    hosts = quality_rules.failed_hosts(docs)
    assert [r.host for r in hosts.collect()] == ["bad"]
    gone = {r.doc_id for r in quality_rules.judged(docs, hosts).filter("not rules.kept").collect()}
    assert gone == set(range(300))


def test_shards_are_equal_and_numbered_without_gaps(spark, odd_docs, no_docs):
    assert sharding.shard_documents(no_docs).count() == 0
    assert sharding.shard_documents(odd_docs).count() == odd_docs.count()
    rng = random.Random(2)
    # A third of the rows have one text.
    texts = ["copy " * 20 if i % 3 == 0 else "x" * rng.randrange(400) for i in range(4000)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    sizes, slots = {}, {}
    for r in rows:
        assert r.size == len(texts[r.doc_id]) + 1
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_whole_rows_in_slot_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_RUN", 100)
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat(concat('word ', id), 1 + id % 9) as text", "id % 5 as run", "-id as other")
    out = sharding.shard_documents(docs, 4)
    assert sorted(out.select("doc_id", "text", "other").collect()) == sorted(docs.select("doc_id", "text", "other").collect())
    files = {}
    for r in out.select("shard", "run", "slot", F.input_file_name().alias("file"), F.col("_metadata.row_index").alias("at")).collect():
        files.setdefault((r.shard, r.run), []).append((r.file, r["at"], r.slot))
    assert len(files) > 4
    for shard in range(4):
        slots = []
        for key in sorted(k for k in files if k[0] == shard):
            assert len({f for f, *_ in files[key]}) == 1 and f"shard={shard}/" in files[key][0][0]
            slots += [slot for *_, slot in sorted(files[key])]
        assert slots == list(range(len(slots)))


def test_licenses_by_phrase_and_notice(spark, odd_docs, no_docs, odd_texts):
    assert licenses.scan_licenses(no_docs).count() == 0
    assert licenses.scan_licenses(odd_docs).count() == len(odd_texts) + 1
    texts = ["Under the MIT\n License; not the mit-licensed. MIT license", "GNU General Public License", "general public",
             "x Redistribution and use in source and binary forms, with or without any modification, are permitted "
             "provided that the following conditions are met:", "Licensed under CC BY-NC 4.0.", ""]
    got = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert tuple(got[0])[1:-1] == (10, 2, 2, 8, "mit", "mit", 1.0)
    assert (got[1].n_base, got[1].first_word, got[1].labels) == (1, 1, "gpl")
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, None, "", 0.0)
    assert (got[3].base_labels, got[3].labels) == ("", "bsd") and 0.8 <= got[3].score < 1
    assert got[4].labels == "cc-by-nc" and tuple(got[5])[1:] == (0, 0, None, None, "", "", 0.0, [])
    assert [tuple(n) for n in got[3].notices] == [("bsd", 1, 23, got[3].score)]


def test_notices_need_their_own_words_in_one_place(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction")
    half = " ".join(mit.split()[:12])
    spread = " ".join(f"{w} filler filler filler filler" if i % 3 == 2 else w for i, w in enumerate(mit.split()))
    texts = ["licensed under cc " * 4, half, f"{half} {half} {half}", spread, f"a b {mit} c {mit}", "Licensed under \u212a CC BY 4.0",
             "This program is free software: you can redistribute it and modify it under the terms of the GNU General Public License "
             "as published by the Free Software Foundation"]
    got = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].labels for i in range(7)] == ["", "", "", "", "mit", "", "gpl"]
    assert [(n.first_word, n.end_word) for n in got[4].notices] == [(2, 31), (32, 61)]


def test_toxicity_needs_insult_and_group_together(spark):
    """Made-up words: an insult or a group alone is harmless, both in one text are not."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words = [f"plain{rng.randrange(300)}" for _ in range(30)]
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["grumbly"] * insult + ["zorbians"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 800").select("doc_id", "label"))
    right = scored.join(docs.select("doc_id", "label"), "doc_id").filter("doc_id >= 800").agg(
        F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_on_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    got = quality_classifier.document_quality(spark, sf01)
    assert got.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert got.filter("score is null or score < 0 or score > 1").count() == 0
    held = got.filter("held_out").join(labels, "doc_id")
    assert held.filter("predicted = quality").count() > 0.95 * held.count()


def test_labels_of_other_documents_do_not_use_up_the_sample(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "if(id % 2 = 0, 'good words', 'poor stuff') as text")
    own = docs.selectExpr("doc_id", "int(doc_id % 2 = 0) as label")
    others = spark.range(1000, 21000).selectExpr("id as doc_id", "int(id % 2) as label")
    few = Fitting(rows_per_label=50)
    assert {r.score for r in quality_classifier.score_quality(docs, others, few).collect()} == {0.5}
    scored = quality_classifier.score_quality(docs, own.union(others), few).collect()
    assert all((r.score > 0.9) if r.doc_id % 2 == 0 else (r.score < 0.1) for r in scored)


def test_scores_of_odd_tables(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    for score in (toxicity.score_toxicity, quality_classifier.score_quality):
        assert {r.score for r in score(odd_docs, none).collect()} == {0.5}
        assert score(no_docs, none).count() == 0
        some = spark.createDataFrame([(1, 0), (4, 1), (5, 1), (8, None)], "doc_id long, label int")
        assert all(0 <= r.score <= 1 for r in score(odd_docs, some).collect())
