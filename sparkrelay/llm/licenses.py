"""License notices in texts, found by diagonal voting.

All rolling runs of words of a text are hashed and joined with the hashes of
known notices.  Each match votes for a diagonal: the text's word minus the
notice's word.  Votes of one notice gather on one diagonal, or on neighbouring
ones where words were added or left out, and neighbours are merged into a span.
A span is then verified both ways: enough places of the notice must be found in
it, each counted once however often it stands there, and enough of the span's own
words must come from the notice.

Short phrases must be there in full, word by word.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus
from .quality_rules import let

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Paragraphs of license texts and common notices, with their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("mit", "The Software is provided \"as is\", without warranty of any kind, express or implied, including but not limited "
            "to the warranties of merchantability, fitness for a particular purpose and noninfringement"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

#: Words of a run for phrases and for notices.
_RUNS = (2, 3)
#: How far diagonals of one notice may lie apart, how much of it must be there, and how much of its span it must fill.
_SLACK, _SHARE, _FILLED = 3, 0.8, 0.6
_APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each run of words of each phrase and notice: a few hundred, whatever the corpus."""
    rows = []
    for number, (label, text, run) in enumerate(
            [(label, p, _RUNS[0]) for p, label in PHRASES.items()] + [(label, n, _RUNS[1]) for label, n in NOTICES]):
        words = [w for w in re.split(_APART, text.lower()) if w]
        rows += [(number, label, run == _RUNS[0], i, len(words) - run + 1, words[i:i + run])
                 for i in range(len(words) - run + 1)]
    rows.append((-1, None, False, 0, 1, [""]))  # matches the row that every text has
    found = spark.createDataFrame(rows, "template int, label string, phrase boolean, at int, runs int, words array<string>")
    return found.select("template", "label", "phrase", "at", "runs", _hash(F.col("words")).alias("hash"))


def _hash(words: Column) -> Column:
    return F.aggregate(words, F.size(words).cast("long"), lambda h, w: F.xxhash64(h, w))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every whole text of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, or
    null), ``base_labels``, ``labels`` (with those of notices; both sorted,
    joined by commas, empty without any), ``score``: 1 with a phrase, else
    the largest share of a notice found, and ``notices``: where each stands (``label``,
    ``first_word``, ``end_word``, ``share``).  A null text has no words; repeated
    rows each give a row.
    """
    def runs(w: Column, k: int) -> Column:
        last = F.size(w) - k
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
            i.alias("i"), _rolled([F.get(w, i + j) for j in range(k)]).alias("hash")))).otherwise(F.array())

    def _rolled(words: list[Column]) -> Column:
        h = F.lit(len(words)).cast("long")
        for w in words:
            h = F.xxhash64(h, w)
        return h

    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _APART), lambda w: w != "")
    own = F.struct(F.lit(0).alias("i"), _rolled([F.lit("")]).alias("hash"))
    parts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.concat(
        F.array(own), *(runs(w, k) for k in _RUNS)).alias("runs")))
    found = (docs.select("doc_id", F.xxhash64(text).alias("text_hash"), parts.alias("parts"))
             .select("doc_id", "text_hash", "parts.n_words", F.explode("parts.runs").alias("run"))
             .select("doc_id", "text_hash", "n_words", "run.i", "run.hash")
             .join(F.broadcast(_templates(spark)), "hash"))
    text_key = ["doc_id", "text_hash", "n_words"]
    found = found.withColumn("diagonal", F.col("i") - F.col("at"))
    # Neighbouring diagonals of one notice are one span; phrases stay apart.
    order = "over (partition by doc_id, text_hash, template order by diagonal)"
    spans = (found.withColumn("step", F.expr(f"diagonal - lag(diagonal) {order}"))
             .withColumn("new", F.expr(f"step is null or step > if(phrase, 0, {_SLACK})"))
             .withColumn("span", F.expr(f"sum(int(new)) {order}"))
             .groupBy(*text_key, "template", "label", "phrase", "runs", "span")
             .agg(F.size(F.collect_set("at")).alias("places"), F.size(F.collect_set("i")).alias("own"),
                  F.min("i").alias("start"), (F.max("i") + 1).alias("end"), F.count("*").alias("rows"))
             .filter(~F.col("phrase") | (F.col("places") == F.col("runs"))))
    share, base = F.col("places") / F.col("runs"), F.col("phrase")
    notice = (~base & (F.col("template") >= 0) & (share >= _SHARE)
              & (F.col("own") >= _FILLED * (F.col("end") - F.col("start"))))

    def joined(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    result = spans.groupBy(*text_key).agg(
        F.max(F.when(F.col("template") < 0, F.col("rows"))).alias("copies"),
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(base).alias("base_labels"),
        joined(base | notice).alias("labels"),
        F.coalesce(F.max(F.when(base | notice, share)), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_set(F.when(notice, F.struct(
            "label", F.col("start").cast("long").alias("first_word"), (F.col("end") + _RUNS[1] - 1).cast("long").alias("end_word"),
            share.alias("share"))))).alias("notices"))
    return result.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies", "text_hash")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(read_corpus(spark, folder, "documents"))
