"""Factorization machines over hashed terms of texts.

A text is the set of its terms, each known by a 64-bit hash.  The machine adds
a weight for every term and, for every pair of terms, the dot product of two
short vectors, so it learns what terms mean together.  The sum over all pairs
is half of ``|sum of vectors|**2 - sum of |vector|**2``, which takes time
linear in the number of terms.

Learning uses a bounded sample of labelled rows.  Terms whose frequency
differs most between the labels are chosen by counts in Spark; only those rows'
chosen terms reach the Spark driver, where the machine is fitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import written
from .textbytes import text_blocks, text_column

#: From bytes and offsets of a run of texts: the text and the hash of each term; repeats are allowed.
Terms = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Fitting:
    """Bounds and settings of learning."""

    rows_per_label: int = 4000
    terms: int = 1024
    least_rows: int = 4
    factors: int = 8
    steps: int = 150
    rate: float = 0.05
    decay: float = 1e-3


class FactorizationMachine:
    """Weights, vectors and hashes of the chosen terms; hashes are in ascending order."""

    def __init__(self, hashes: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.hashes, self.bias, self.weights, self.vectors = hashes, bias, weights, vectors
        self._seen = np.zeros(1 << 16, bool)  # rules out most terms before the binary search
        self._seen[(hashes >> np.uint64(48)).astype(np.int64)] = True

    def chosen(self, text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text and chosen term among the terms given."""
        maybe = np.flatnonzero(self._seen[(hashes >> np.uint64(48)).astype(np.int64)])
        if not len(self.hashes) or not len(maybe):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text, hashes = text[maybe], hashes[maybe]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        pairs = np.unique(text[found] * len(self.hashes) + at[found])
        return pairs // len(self.hashes), pairs % len(self.hashes)

    def scores(self, n: int, text: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Probability of label 1 for texts 0 to n-1, given their distinct chosen terms."""
        total = np.bincount(text, self.weights[term], n) + self.bias
        for f in range(self.vectors.shape[1]):
            v = self.vectors[term, f]
            total += (np.bincount(text, v, n) ** 2 - np.bincount(text, v * v, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, importance: np.ndarray, s: Fitting) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors by gradient steps (Adam) on the weighted logistic loss."""
    random = np.random.default_rng(7)
    importance = importance / importance.sum()
    share = float(np.clip(importance @ y, 1e-3, 1 - 1e-3))
    parts = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]),
             random.normal(0, 0.05, (x.shape[1], s.factors))]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, s.steps + 1):
        bias, w, v = parts
        xv = x @ v.astype(np.float32)
        total = bias + x @ w.astype(np.float32) + ((xv ** 2).sum(1) - x @ (v ** 2).sum(1).astype(np.float32)) / 2
        error = ((1 / (1 + np.exp(-np.clip(total, -30, 30))) - y) * importance).astype(np.float32)
        back = x.T @ np.column_stack([error, error[:, None] * xv])
        slopes = [error.sum(keepdims=True), back[:, 0] + s.decay * w, back[:, 1:] - v * back[:, :1] + s.decay * v]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
            parts[i] = parts[i] - s.rate * move
    return float(parts[0][0]), parts[1], parts[2]


def learn(docs: DataFrame, labels: DataFrame, terms: Terms, settings: Fitting = Fitting()) -> FactorizationMachine:
    """Fit a machine on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1, and those of documents not in ``docs``, are ignored.  At most ``rows_per_label`` rows of
    each label are used, chosen by a hash of ``doc_id``; each counts for as
    many rows as it stands for, so scores keep the true share of label 1.
    Without any labelled row, or with one label only, every text gets the share
    of label 1 seen (one half without rows).
    """
    labels = labels.filter("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    labels = written(labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = 0.5 if not counts else 0.999 if 1 in counts else 0.001
        return FactorizationMachine(np.zeros(0, np.uint64), float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, 1)))
    order = F.xxhash64("doc_id", F.lit(11))
    picked = [labels.filter(F.col("label") == k).orderBy(order, "doc_id").limit(settings.rows_per_label) for k in (0, 1)]
    # Two times rows_per_label ids: small whatever the corpus.
    rows = written(docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            label = text_column(b, "label").to_numpy()
            found = []
            for a, z, data, offsets in text_blocks(text_column(b)):
                text, hashes = terms(data, offsets)
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                found.append((hashes[new], label[a + text[new]]))
            if found:
                hashes, ones = (np.concatenate(c) for c in zip(*found))
                distinct, back = np.unique(hashes, return_inverse=True)
                n, n1 = np.bincount(back, minlength=len(distinct)), np.bincount(back, ones, len(distinct))
                yield pa.RecordBatch.from_pydict({"term": distinct.view(np.int64), "n0": (n - n1).astype(np.int64),
                                                  "n1": n1.astype(np.int64)})

    size = {k: min(n, settings.rows_per_label) for k, n in counts.items()}
    p0, p1 = (F.col("n0") + 0.5) / (size[0] + 1), (F.col("n1") + 0.5) / (size[1] + 1)
    apart = F.abs(p1 - p0) / F.sqrt(p0 * (1 - p0) / size[0] + p1 * (1 - p1) / size[1])
    best = (rows.mapInArrow(count, "term bigint, n0 bigint, n1 bigint").groupBy("term").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
            .filter(F.col("n0") + F.col("n1") >= settings.least_rows)
            .orderBy(apart.desc(), "term").limit(settings.terms).select("term").collect())
    hashes = np.sort(np.array([r.term for r in best], np.int64).view(np.uint64))
    empty = FactorizationMachine(hashes, 0.0, np.zeros(len(hashes)), np.zeros((len(hashes), 1)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for a, z, data, offsets in text_blocks(text_column(b)):
                text, term = empty.chosen(*terms(data, offsets))
                own = np.split(term.astype(np.int32), np.searchsorted(text, np.arange(1, z - a)))
                yield pa.RecordBatch.from_pydict({"label": text_column(b, "label").slice(a, z - a),
                                                  "terms": pa.array(own, pa.list_(pa.int32()))})

    known = rows.mapInArrow(features, "label int, terms array<int>").toArrow()
    y = known["label"].to_numpy().astype(float)
    x = np.zeros((len(y), len(hashes)), np.float32)
    for i, own in enumerate(known["terms"].to_pylist()):
        x[i, own] = 1
    importance = np.where(y == 1, counts[1] / size[1], counts[0] / size[0])
    return FactorizationMachine(hashes, *fit(x, y, importance, settings))


def score(docs: DataFrame, machine: FactorizationMachine, terms: Terms) -> DataFrame:
    """All rows and columns of ``docs``, with ``score`` (0 to 1) of the whole ``text``; null counts as empty.

    A column of ``docs`` named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # at most Fitting.terms terms

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            parts = [m.scores(z - a, *m.chosen(*terms(data, offsets))) for a, z, data, offsets in text_blocks(text_column(b))]
            yield b.append_column("score", pa.array(np.concatenate(parts) if parts else np.zeros(0)))

    docs = docs.drop("score")
    from pyspark.sql.types import DoubleType, StructType
    return docs.mapInArrow(add, StructType([*docs.schema.fields]).add("score", DoubleType()))
