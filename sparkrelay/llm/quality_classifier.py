"""Quality scores from a factorization machine over words, text structure and text metadata.

Structure (shares of capitals, symbols, digits, repeated and distinct words,
line and word lengths) and metadata (length, share of non-ASCII bytes) are
turned into hashed terms, one for the interval that a figure falls in.  Pairs of terms let the
machine judge, say, many symbols in a short text unlike the same in a long one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus
from .factorization import Fitting, learn, score
from .textbytes import Words, mixed
from .toxicity import held_out

#: A text counts as good from this score on.
THRESHOLD = 0.5

_KINDS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "capitals": range(65, 91), "digits": range(48, 58), "stops": b".,;:", "calls": b"!?",
    "symbols": b"#*$%&|<>~^=+_\\/@{}[]", "lines": b"\n", "foreign": range(128, 256)}.items()}


def _totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def structure(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Figures of each text, as interval numbers: shares in twentieths, lengths by powers of two."""
    size = np.maximum(np.diff(offsets), 1)
    n = np.maximum(words.per_text, 1)
    out = {k: np.ceil(20 * np.minimum(1, 3 * _totals(kind[data], offsets) / size)) for k, kind in _KINDS.items()}
    w = words.hashes()
    text = np.repeat(np.arange(len(size)), words.per_text)
    again = np.zeros(len(w), bool)
    again[1:] = (w[1:] == w[:-1]) & (text[1:] == text[:-1])
    first = words.first
    out["repeats"] = np.ceil(20 * np.diff(np.concatenate([[0], np.cumsum(again)])[first]) / n)
    order = np.lexsort((w, text))
    same = np.zeros(len(w), bool)
    same[1:] = (w[order][1:] == w[order][:-1]) & (text[order][1:] == text[order][:-1])
    out["distinct"] = np.ceil(20 * (1 - np.bincount(text[order][same], minlength=len(size)) / n))
    out["word length"] = np.round(size / n)
    out["length"] = np.round(np.log2(size))
    return out


def quality_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, structure and metadata of each text."""
    words = Words(data, offsets)
    every = np.arange(len(offsets) - 1)
    texts, hashes = [np.repeat(every, words.per_text)], [words.hashes()]
    for i, values in enumerate(structure(data, offsets, words).values()):
        texts.append(every)
        hashes.append(mixed(np.uint64(i + 1 << 32) + np.clip(values, 0, 1000).astype(np.uint64)))
    return np.concatenate(texts), np.concatenate(hashes)


def score_quality(docs: DataFrame, labelled: DataFrame, settings: Fitting = Fitting()) -> DataFrame:
    """``docs`` with ``score``, learned from ``labelled`` (``doc_id``, ``label``; 1 is good).

    Every whole text gets a score; a null text counts as empty.
    """
    return score(docs, learn(docs, labelled, quality_terms, settings), quality_terms)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    A third of the labelled documents is kept from learning, to measure by.
    """
    labels = read_corpus(spark, folder, "labels").filter(~held_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, labels).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
