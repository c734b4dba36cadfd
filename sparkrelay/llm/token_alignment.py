"""How the tokens of two tokenizers meet in the same texts, and how often each pair does so.

Where tokens of both end at the same byte, they are cut into groups; tokens
whose bytes overlap are linked.  A first pass over the texts finds the distinct
pairs of ids that are linked anywhere, and how often in each task.  The pairs get
a minimal perfect hash, so that counts are plain vectors, one number a pair and no
keys, which are summed up in a tree of tasks.  The pairs themselves are kept once,
to verify what a look-up finds.  A second pass aligns the texts again and looks
up the counts of their links.

Pairs are divided by the second tokenizer's id into parts of bounded size.  Hash,
pairs and counts of a part lie in the shared work folder, from where tasks read
them, one part at a time.

Neither tokenizer joins the end of a word with white space after it, but for carriage
returns.  So texts are cut there, and each distinct piece is encoded and aligned once
per worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..operators.archive import filesystem_for
from ..session import new_work_dir
from .bpe import _BYTES, _SPACE, BYTE_LEVEL, broadcast_vocabulary, default_vocabulary, text_runs
from .corpus import read_corpus, written
from .perfect_hash import PerfectHash
from .textbytes import text_column

#: Most pairs of one part; a worker holds 17 bytes for each.
PART_PAIRS = 4_000_000
#: Vectors of counts that one task sums up, and counts in a slice of a vector.
_FAN, _SLICE = 16, 1 << 16
#: Distinct pieces of text that a worker remembers.
_MOST_PIECES = 400_000
#: Pieces of more characters are encoded on their own, by a library that bears very long runs.
_LONG_PIECE = 10_000
#: White space that always begins a new token after a word; a carriage return may end one.
_SPACES = {chr(i) for i in range(0x3001) if re.match(f"[{_SPACE}]", chr(i))}
_RARE = "\0" + "".join(sorted(_SPACES - {" ", "\n"}))
_BLANK = _SPACE.replace(r"\x09-\x0D", r"\x09-\x0C")
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+(?:\r[{_SPACE}]*[^{_SPACE}]*)*|[{_SPACE}]+")
_B = 0xFFFFFFFF


class Aligner:
    """Aligned tokens of pieces of text, each worked out once.

    ``known`` numbers the pieces.  ``figures`` has a column for each of them: tokens
    of both tokenizers, groups, links, and whether the tokens spell the piece out.
    ``pairs`` holds the links of all pieces in order, first id * 2**32 + second id;
    ``groups`` the ids of each piece's groups as text, such as ``a1,a2|b1;a3|b2;``.
    """

    def __init__(self, first: bytes, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.exact, self.second = Tokenizer.from_buffer(first), SentencePieceProcessor(model_proto=second)
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.exact.no_padding()
        self.first = _fast_encoder(json.loads(first))
        names = self.exact.get_vocab()
        self.first_size = np.zeros(max(names.values()) + 1, np.int64)
        self.first_size[list(names.values())] = [len(t) for t in names]  # a character stands for a byte
        self.second_bytes = [self._bytes(i) for i in range(self.second.get_piece_size())]
        self.second_size = np.array([len(b) for b in self.second_bytes])
        self.space = self.second.piece_to_id("▁")
        inner = re.compile(f"[^{_SPACE}▁][{_BLANK}▁]|▁[{_BLANK}]")
        if any(inner.search(self.second.id_to_piece(i)) for i in range(len(self.second_bytes))):
            raise ValueError("pieces that go on after a word aren't supported")
        self.clear()

    def _bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.figures, self.pairs = np.zeros((5, 0), np.int64), np.zeros(0, np.int64)

    def _first_ids(self, pieces: list[str]) -> np.ndarray:
        """Ids of all pieces in turn.  Pieces that end with a word are encoded at once: no token goes on after it."""
        out, joined = [], []
        for p in pieces:
            if len(p) < _LONG_PIECE and p[-1] not in _SPACES:
                joined.append(p)
                continue
            out += [self.first("".join(joined)), self.exact.encode(p, add_special_tokens=False).ids]
            joined = []
        return np.concatenate([np.array(ids, np.int64) for ids in [*out, self.first("".join(joined))]])

    def _second_ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece inside a text: the tokenizer puts a space before it, as texts have at their start."""
        spaced = [p[0] == " " for p in pieces]
        found = self.second.encode([p[1:] if s else p for p, s in zip(pieces, spaced)], num_threads=1)
        return [(ids or [self.space]) if s else ids[1:] for ids, s in zip(found, spaced)]

    def _learn(self, pieces: list[str]) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        raw, ids = [p.encode() for p in pieces], self._second_ids(pieces)
        spelt = np.ones(len(pieces), bool)
        if b"".join([self.second_bytes[i] for i in chain.from_iterable(ids)]) != b"".join(raw):
            spelt[:] = [b"".join([self.second_bytes[i] for i in own]) == r for own, r in zip(ids, raw)]
            ids = [own if good else [] for own, good in zip(ids, spelt)]  # such texts have no tokens
            pieces = [p for p, good in zip(pieces, spelt) if good]
        a, b = self._first_ids(pieces), np.fromiter(chain.from_iterable(ids), np.int64)
        end_a, end_b = np.cumsum(self.first_size[a]), np.cumsum(self.second_size[b])
        ends = np.cumsum(np.where(spelt, [len(r) for r in raw], 0))
        low = np.searchsorted(end_b, end_a - self.first_size[a], "right")
        links = np.searchsorted(end_b, end_a, "left") - low + 1
        of = np.repeat(np.arange(len(a)), links)
        other = np.arange(len(of)) - np.repeat(np.cumsum(links) - links, links) + low[of]
        groups = end_a[np.isin(end_a, end_b, assume_unique=True)]
        until = [np.searchsorted(end, ends, "right") for end in (end_a, end_b, groups)]
        figures = [np.diff(u, prepend=0) for u in until]
        total = np.concatenate([[0], np.cumsum(links)])
        figures += [np.diff(total[until[0]], prepend=0), spelt]
        self.figures = np.concatenate([self.figures, np.array(figures, np.int64)], 1)
        self.pairs = np.concatenate([self.pairs, a[of] << 32 | b[other]])
        # Tokens in the order in which groups name them: each group's first ids, then its second ids.
        place = np.concatenate([2 * np.searchsorted(groups, end_a), 2 * np.searchsorted(groups, end_b) + 1])
        order = np.argsort(place, kind="stable")
        text, at = _numbers(np.concatenate([a, b])[order], place[order])
        cuts = at[until[0] + until[1]].tolist()
        self.groups += [text[x:y] for x, y in zip([0, *cuts], cuts)]

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all texts, and how many each text has: none where tokens don't spell it out."""
        cut = [_cut(" " + t) if t else [] for t in texts]
        new = set().union(*cut) - self.known.keys()
        if new:
            self._learn(list(new))
        sizes = np.array([len(c) for c in cut])
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        wrong = np.bincount(text, self.figures[4][numbers] == 0, len(texts)) > 0
        return numbers[~wrong[text]], np.where(wrong, 0, sizes)


def _cut(text: str) -> list[str]:
    """Pieces of a text that begins with a space."""
    if not any(c in text for c in _RARE):
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]
        if " " not in pieces and "\n" not in pieces:  # no white space runs
            return pieces
    return _PIECES.findall(text)


def _fast_encoder(spec: dict) -> Callable[[str], list[int]]:
    """Encodes plain text with a byte-level vocabulary whose ids are in the order of its merges."""
    own, ids = {ord(c): b for b, c in _BYTES.items()}, spec["model"]["vocab"]
    made = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
    if made != sorted(made) or not spec["pre_tokenizer"].get("use_regex", True):
        raise ValueError("ids do not stand for the order of merges")
    ranks = {t.translate(own).encode("latin-1"): i for t, i in ids.items() if i <= made[-1]}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _numbers(ids: np.ndarray, place: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``ids`` as decimal text, and where each begins in it.

    A comma follows within a place, ``|`` after an even one, ``;`` after an odd one.
    """
    digits = 1 + sum((ids >= 10 ** k).astype(np.int64) for k in range(1, 10))
    at = np.concatenate([[0], np.cumsum(digits + 1)])
    out = np.zeros(at[-1], np.uint8)
    out[at[1:] - 1] = np.where(place == np.append(place[1:], -1), ord(","), np.where(place % 2, ord(";"), ord("|")))
    for k in range(int(digits.max(initial=0))):
        own = digits > k
        out[at[1:][own] - 2 - k] = ids[own] // 10 ** k % 10 + ord("0")
    return out.tobytes(), at


_aligners: dict[tuple, Aligner] = {}


def _aligner(first, second) -> Aligner:
    """The worker's aligner for two broadcast vocabulary files."""
    key = tuple(hashlib.sha256(x.value).hexdigest() for x in (first, second))
    if key not in _aligners:
        _aligners[key] = Aligner(first.value, second.value)
    return _aligners[key]


class PairCounts:
    """Counts of linked pairs, read part by part from the shared folder."""

    def __init__(self, path: str, parts: int):
        self.path, self.parts, self.held = path, parts, -1

    def _load(self, part: int) -> None:
        if self.held == part:
            return
        self.index, self.keys = read_index(f"{self.path}/index", part)
        self.counts = np.zeros(len(self.keys), np.int64)
        for r in _rows(f"{self.path}/counts", part):
            values = np.frombuffer(r["counts"], np.int64)
            self.counts[r["slice"] * _SLICE:r["slice"] * _SLICE + len(values)] = values
        self.most = np.zeros(int((self.keys & _B).max(initial=0)) + 1, np.int64)
        np.maximum.at(self.most, self.keys & _B, self.counts)
        self.held = part

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether it is the highest of its second id."""
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        part = (pairs & _B) % self.parts
        for k in np.unique(part).tolist():
            self._load(k)
            own = np.flatnonzero(part == k)
            at = verified(self.index, self.keys, pairs[own])
            counts[own] = self.counts[at]
            best[own] = self.counts[at] == self.most[pairs[own] & _B]
        return counts, best


def verified(index: PerfectHash, keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Numbers of ``pairs``; an unknown one raises ``KeyError``."""
    at = index(pairs)
    if (at < 0).any() or (keys[at] != pairs).any():
        raise KeyError("a pair that the first pass hasn't seen: the texts have changed")
    return at


def _rows(path: str, part: int) -> list[dict]:
    fs, folder = filesystem_for(path)
    return ds.dataset(f"{folder}/part={part}", filesystem=fs, format="parquet").to_table().to_pylist()


def read_index(path: str, part: int) -> tuple[PerfectHash, np.ndarray]:
    """Hash and pairs of one part, the pairs in the order of their numbers."""
    r, = _rows(path, part)
    return PerfectHash(np.frombuffer(r["levels"], np.int64), np.frombuffer(r["words"], "<u8")), np.frombuffer(r["keys"], np.int64)


def _linked_pairs(docs: DataFrame, first, second) -> DataFrame:
    """Linked pairs of each task with their counts: ``task``, ``pair``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen = _aligner(first, second), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            times = np.repeat(np.pad(seen, (0, len(aligner.known) - len(seen))), aligner.figures[3])
            pairs, at = np.unique(aligner.pairs[times > 0], return_inverse=True)
            n = np.zeros(len(pairs), np.int64)
            np.add.at(n, at, times[times > 0])
            return pa.RecordBatch.from_pydict({
                "task": np.full(len(pairs), TaskContext.get().partitionId(), np.int32), "pair": pairs, "n": n})

        for b in batches:
            for _, texts in text_runs(text_column(b)):
                if len(aligner.known) > _MOST_PIECES:
                    yield counted()
                    aligner.clear()
                    seen = seen[:0]
                numbers, _ = aligner.pieces(texts)
                seen = np.pad(seen, (0, len(aligner.known) - len(seen))) + np.bincount(numbers, minlength=len(aligner.known))
        yield counted()

    return docs.select("text").mapInArrow(count, "task int, pair bigint, n bigint")


def count_pairs(docs: DataFrame, first, second, most: int = PART_PAIRS, fan: int = _FAN) -> tuple[str, int]:
    """Count the linked pairs of all texts; the folder of the counts and its number of parts."""
    linked = written(_linked_pairs(docs, first, second), "linked-pairs")
    distinct = linked.select("pair").distinct()
    parts = distinct.count() // most + 1
    part = F.pmod(F.col("pair").bitwiseAND(_B), F.lit(parts)).cast("int").alias("part")
    folder = new_work_dir(docs.sparkSession, "pair-counts")

    def build(pairs: pa.Table) -> pa.Table:
        keys = pairs["pair"].to_numpy()
        index = PerfectHash.of(keys)
        ordered = np.zeros(len(keys), np.int64)
        ordered[index(keys)] = keys
        return pa.table({"part": pairs["part"][:1], "levels": pa.array([index.levels.tobytes()], pa.binary()),
                         "words": pa.array([index.words.tobytes()], pa.binary()), "keys": pa.array([ordered.tobytes()], pa.binary())})

    (distinct.select(part, "pair").groupBy("part").applyInArrow(build, "part int, levels binary, words binary, keys binary")
     .write.partitionBy("part").parquet(f"{folder}/index"))

    def slices(part: int, node: int, counts: np.ndarray) -> pa.RecordBatch:
        cuts = range(0, len(counts), _SLICE)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part] * len(cuts), pa.int32()), "node": pa.array([node] * len(cuts), pa.int32()),
            "slice": pa.array(range(len(cuts)), pa.int32()),
            "counts": pa.array([counts[c:c + _SLICE].tobytes() for c in cuts], pa.binary())})

    def leaf(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, keys = read_index(f"{folder}/index", key[0].as_py())
        counts = np.zeros(len(keys), np.int64)
        for b in batches:
            np.add.at(counts, verified(index, keys, b["pair"].to_numpy()), b["n"].to_numpy())
        yield slices(key[0].as_py(), key[1].as_py(), counts)

    def inner(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            for values in b["counts"]:
                total = total + np.frombuffer(values.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({
            **{n: pa.array([k.as_py()], pa.int32()) for n, k in zip(("part", "node", "slice"), key)},
            "counts": pa.array([np.asarray(total).tobytes()], pa.binary())})

    schema = "part int, node int, slice int, counts binary"
    node = F.floor(F.col("node") / fan).cast("int").alias("node")
    nodes = (linked.agg(F.max("task")).first()[0] or 0) // fan + 1
    vectors = (linked.select(part, F.floor(F.col("task") / fan).cast("int").alias("node"), "pair", "n")
               .groupBy("part", "node").applyInArrow(leaf, schema))
    while nodes > 1:
        vectors = vectors.select("part", node, "slice", "counts").groupBy("part", "node", "slice").applyInArrow(inner, schema)
        nodes = (nodes - 1) // fan + 1
    vectors.write.partitionBy("part").parquet(f"{folder}/counts")
    return folder, parts


def align_tokens(docs: DataFrame, first: str, second: str, most: int = PART_PAIRS, fan: int = _FAN) -> DataFrame:
    """Align the tokens of every whole text of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``first`` is a byte-level vocabulary file of the ``tokenizers`` library, which gets
    a space before each text, ``second`` a ``sentencepiece`` model with byte fallback,
    which adds one.  Special tokens in a text are plain text.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent of its second id, ties included), ``count_sum``
    (counts of the links' pairs in all of ``docs``) and ``groups_sha256``, a hash of the groups'
    ids.  A text that is null, empty or not spelt out by its tokens has zeros and an empty hash.
    Repeated rows count each.  ``docs`` is read twice and must give the same rows each time.
    """
    shared = broadcast_vocabulary(docs.sparkSession, first), broadcast_vocabulary(docs.sparkSession, second)
    folder, parts = count_pairs(docs, *shared, most, fan)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, counts = _aligner(*shared), PairCounts(folder, parts)
        sums = np.zeros((2, 0), np.int64)
        for b in batches:
            for row, texts in text_runs(text_column(b)):
                if len(aligner.known) > _MOST_PIECES:
                    aligner.clear()
                    sums = sums[:, :0]
                numbers, sizes = aligner.pieces(texts)
                sums = _looked_up(aligner, counts, sums, numbers)
                figures = np.concatenate([aligner.figures[:4], sums])
                ends = np.concatenate([[0], np.cumsum(sizes)])
                totals = np.zeros((6, len(numbers) + 1), np.int64)
                np.cumsum(figures[:, numbers], 1, out=totals[:, 1:])
                totals = totals[:, ends[1:]] - totals[:, ends[:-1]]
                spelled, at = list(map(aligner.groups.__getitem__, numbers.tolist())), ends.tolist()
                hashes = [hashlib.sha256(b"".join(spelled[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": b.column(0).slice(row, len(texts)),
                    **dict(zip(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"), totals)),
                    "groups_sha256": pa.array(hashes, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(look_up, (
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "n_best bigint, count_sum bigint, groups_sha256 string"))


def _looked_up(aligner: Aligner, counts: PairCounts, sums: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``sums`` (best links and counts of all links of each piece; -1: not looked up yet) with the pieces ``numbers``."""
    sums = np.pad(sums, ((0, 0), (0, len(aligner.known) - sums.shape[1])), constant_values=-1)
    new = np.unique(numbers)
    new = new[sums[0, new] < 0]
    size, ends = aligner.figures[3][new], np.cumsum(aligner.figures[3])[new]
    piece = np.repeat(np.arange(len(new)), size)
    found, best = counts(aligner.pairs[np.arange(len(piece)) + np.repeat(ends - np.cumsum(size), size)])
    own = np.zeros((2, len(new)), np.int64)
    np.add.at(own[0], piece, best)
    np.add.at(own[1], piece, found)
    sums[:, new] = own
    return sums


def document_alignment(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Aligned tokens of all documents.

    By default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    return align_tokens(read_corpus(spark, folder, "documents"), first or default_vocabulary("byte_bpe_50k.json"),
                        second or default_vocabulary("piece_bpe_32k.model"))
