"""Toxicity scores from a factorization machine over hashed words and word beginnings.

Word beginnings let the machine know insults in all their inflected forms,
and pairs of terms let it tell an insult aimed at a group from either alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus
from .factorization import Fitting, learn, score
from .textbytes import Words

#: A text counts as toxic from this score on.
THRESHOLD = 0.3
_LENGTHS = (3, 4, 5, 6)

#: What is no letter or digit in ASCII separates words; other characters are letters.
APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words, in lower case, and their first 3 to 6 bytes."""
    words = Words(data, offsets, APART)
    text, size = np.repeat(np.arange(len(offsets) - 1), words.per_text), words.end - words.start
    parts = [(text, words.hashes())]
    for k in _LENGTHS:
        longer = size > k
        parts.append((text[longer], words.hashes(k)[longer] ^ np.uint64(0xB0)))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def score_toxicity(docs: DataFrame, labelled: DataFrame, settings: Fitting = Fitting()) -> DataFrame:
    """``docs`` with ``score``, learned from ``labelled`` (``doc_id``, ``label``; 1 is toxic).

    Every whole text gets a score; null and empty texts get that of a text
    without known terms.
    """
    return score(docs, learn(docs, labelled, word_terms, settings), word_terms)


def held_out(parts: int, part: int):
    """Whether a document is kept from learning, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    A quarter of the labelled documents is kept from learning, to measure by.
    """
    labels = read_corpus(spark, folder, "labels").filter(~held_out(4, 2)).select("doc_id", F.col("toxic").alias("label"))
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
