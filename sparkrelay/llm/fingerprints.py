"""Document fingerprints from prefix polynomial hashes.

``H[i]`` is the polynomial hash of a text's first ``i`` characters modulo the
prime 2**31 - 1.  ``H[j] - H[i]`` depends on the characters from ``i`` to
``j`` and their places alone, so two texts agree on a span exactly when these
differences agree, and where they stop agreeing is found by binary search.
A fingerprint keeps ``H`` at 16 to 32 evenly spaced places; the distance of
the places is a power of two, so the places of a longer text are among those
of a shorter one and any two fingerprints can be compared.

It also keeps ``H`` at anchors, places chosen by the characters that follow them.
Equal passages have the same anchors wherever they stand, and multiplying by a power
of the base makes the hashes of spans at different places comparable, so shifted
copies are found as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus

_PRIME = (1 << 31) - 1
_BASE = 1_000_003_579 % _PRIME
_powers, _inverse_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
#: Characters that decide whether a place is an anchor.
_WINDOW = 12


def _fold(x: np.ndarray) -> np.ndarray:
    """``x`` modulo 2**31 - 1, up to once the modulus."""
    p, s = np.uint64(_PRIME), np.uint64(31)
    x = (x & p) + (x >> s)
    return (x & p) + (x >> s)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base, by doubling."""
    global _powers
    while len(_powers) < n:
        step = np.uint64(pow(_BASE, len(_powers), _PRIME))
        _powers = np.concatenate([_powers, _fold(_powers * step) % np.uint64(_PRIME)])
    return _powers[:n]


def prefix_hashes(text: str) -> np.ndarray:
    """``H[0..n]`` of a text of ``n`` characters, before the last reduction modulo the prime."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_fold((codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes))), out=out[1:])
    return out


def places(n: int) -> np.ndarray:
    """Where a fingerprint of ``n`` characters keeps hashes: multiples of a power of two, and the end."""
    step = 1 << max(0, (max(n, 1) - 1).bit_length() - 5)
    return np.append(np.arange(step, n, step), n)


def anchors(hashes: np.ndarray) -> np.ndarray:
    """Anchors of a text with these prefix hashes: a row each for place, level and ``H`` there.

    A place is an anchor of level ``k`` if the hash of the characters that follow ends in
    ``k`` zero bits.  A text keeps the levels that leave it about 32 to 64 anchors.
    """
    n, p = len(hashes) - 1, np.uint64(_PRIME)
    inner = max(0, n - _WINDOW)
    window = _fold((hashes[_WINDOW:_WINDOW + inner] - hashes[:inner]) % p * inverse_powers(inner)) % p
    mixed = (window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    level = np.bitwise_count((mixed & (~mixed + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    at = np.flatnonzero(level >= max(4, (n - 1).bit_length() - 6))
    return np.stack([at, np.minimum(level[at], 32), (hashes[at] % p).astype(np.int64)])


def inverse_powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base's inverse."""
    global _inverse_powers
    while len(_inverse_powers) < n:
        step = np.uint64(pow(_BASE, -len(_inverse_powers), _PRIME))
        _inverse_powers = np.concatenate([_inverse_powers, _fold(_inverse_powers * step) % np.uint64(_PRIME)])
    return _inverse_powers[:n]


def _spans(n: int, end: int, own: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct spans between the anchors of a level, as length * 2**31 + hash wherever they stand, and how many there are."""
    own = own[:, own[1] >= level]
    at, h = np.concatenate([[0], own[0], [n]]), np.concatenate([[0], own[2], [end]])
    part = (np.diff(h) % _PRIME).astype(np.uint64) * inverse_powers(n + 1)[at[:-1]] % np.uint64(_PRIME)
    return np.unique(np.diff(at) << 31 | part.astype(np.int64), return_counts=True)


def moved_likeness(one: tuple[int, int, np.ndarray], other: tuple[int, int, np.ndarray]) -> float:
    """Share of the longer text in spans between anchors that the other has too, at any place.

    Takes ``(n, H[n], anchors)``.
    """
    n, m = one[0], other[0]
    if not n or not m:
        return float(n == m)
    level = max(4, (max(n, m) - 1).bit_length() - 6)
    (a, times), (b, its) = _spans(*one, level), _spans(*other, level)
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return int((both >> 31) @ np.minimum(times[i], its[j])) / max(n, m)


def to_text(n: int, hashes: np.ndarray, own: np.ndarray) -> str:
    return f"{n:x}:" + hashes.astype(">u4").tobytes().hex() + ":" + ",".join(f"{at:x}.{h:x}" for at, _, h in own.T.tolist())


def common_extension(a: np.ndarray, b: np.ndarray, start: int) -> int:
    """How many entries on from ``start`` two prefix arrays agree on every span, by binary search.

    ``a[i] - a[start]`` and ``b[i] - b[start]`` agree up to the first
    difference of the texts and, but for collisions, at no place after it.
    """
    shift = (int(b[start]) - int(a[start])) % _PRIME
    low, high = start, min(len(a), len(b)) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if (int(b[middle]) - int(a[middle])) % _PRIME == shift:
            low = middle
        else:
            high = middle - 1
    return low - start


def likeness(one: tuple[int, np.ndarray], other: tuple[int, np.ndarray]) -> float:
    """Share of the longer text that two fingerprints show to be equal, place by place.

    Takes ``(n, hashes at places(n))``.  Goes from one common extension to the
    next, skipping the spans that differ.  Two empty texts are alike (1.0).
    """
    (n, a), (m, b) = one, other
    if n < m:
        (n, a), (m, b) = other, one
    if not n:
        return 1.0
    at = places(n)
    if n == m:
        ends = at
    else:  # the longer text's places that both have
        ends = at[at < m]
        step = int(places(m)[0]) if m else 1
        a, b = a[:len(ends)], b[ends // step - 1] if len(ends) else b[:0]
    ends = np.concatenate([[0], ends])
    a, b = np.concatenate([[0], a]), np.concatenate([[0], b])
    same, i = 0, 0
    while i < len(ends) - 1:
        k = common_extension(a, b, i)
        same += int(ends[i + k] - ends[i])
        i += k + 1
    return same / n


def _edited(text: str, nxt: str) -> tuple[int, str]:
    cut = len(text) // 4
    return len(text) - cut, nxt[:cut]


def fingerprint_texts(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    In the edited text, the last quarter (rounded down) is replaced by as many
    first characters of the next document by ``doc_id``, or by all it has; the
    last document is followed by the first.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  A null text is empty.  Rows with one
    ``doc_id`` follow each other in the order of their texts; other columns
    are ignored.

    Texts move once, into ranges of ``doc_id``.  A range's successor is known
    beforehand, so its first document is sent to both ranges.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("doc_id").alias("low"),
                     F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n).alias("cuts")).first()
    starts = np.unique([found.low, *(found.cuts or [])]) if found.low is not None else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), "right") - 1
        opens = starts[own] == ids.to_numpy()
        # The first document of a range also ends the range before; -r-1 marks such a guest in range r.
        return pd.Series([[r, -((r - 1) % len(starts)) - 1] if o else [r] for r, o in zip(own.tolist(), opens.tolist())])

    def fingerprint(hashes: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        n = len(hashes) - 1
        return n, hashes[places(n)] % np.uint64(_PRIME), anchors(hashes)

    def alike(one, other) -> float:
        (n, a, own), (m, b, its) = one, other
        return max(likeness((n, a), (m, b)), moved_likeness((n, int(a[-1]), own), (m, int(b[-1]), its)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows = None, []

        def add(held, text, own) -> None:
            _, doc_id, old, old_own = held
            keep, tail = _edited(old, text)
            new = old[:keep] + tail
            edited = fingerprint(prefix_hashes(new))
            rows.append((doc_id, len(old), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(),
                         to_text(*old_own), to_text(*edited), alike(old_own, edited), alike(old_own, own)))

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for b in batches:
            types = [b.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            for r, guest, doc_id, text in zip(*(b.column(i) for i in range(4))):
                r, guest, doc_id, text = r.as_py(), guest.as_py(), doc_id.as_py(), text.as_py()
                if guest and (before is None or before[0] != r):
                    continue  # only the first guest follows the range's last document
                own = fingerprint(prefix_hashes(text))
                if before is not None and before[0] == r:
                    add(before, text, own)
                before = None if guest else (r, doc_id, text, own)
            yield out()

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    place = F.explode(ranges_of("doc_id"))
    return (docs.select(place.alias("place"), "doc_id", "text")
            .select(F.when(F.col("place") < 0, -F.col("place") - 1).otherwise(F.col("place")).alias("range"),
                    (F.col("place") < 0).alias("guest"), "doc_id", "text")
            .repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text")
            .mapInArrow(compare, schema))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, their likeness to an edited copy and to the next document."""
    return fingerprint_texts(read_corpus(spark, folder, "documents"))
