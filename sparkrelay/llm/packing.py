"""Packing token runs into training sequences: vector bin packing by dot product.

A sequence has several limits at once: tokens, segments (runs of one example,
which attention masks keep apart) and loss-bearing tokens.  Every item is a
vector of what it takes of each.  An open sequence gets the item whose vector
has the largest dot product with the room that is left, so large items go
first and no limit runs out long before the others.  Where items may be cut,
the last gap of a sequence is filled with the beginning of another item.

Every task packs the rows it reads, holding a bounded pool of open items, so
nothing is shuffled and a lost task is simply repeated with the same result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from .bpe import BYTE_LEVEL, Vocabulary, broadcast_vocabulary, default_vocabulary, text_runs, vocabulary
from .corpus import read_corpus, written
from .textbytes import text_column


#: Characters of white space in a row that the fast encoder is spared.
_LONG_RUN = 100_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


class Packer:
    """Packs items ``(key, tokens, loss tokens)`` into sequences under :class:`Limits`.

    ``add`` takes items and ``sequences`` gives closed sequences as lists of
    ``(key, start, length)``; ``start`` is where the piece begins in its item.
    Items are cut only if ``cut`` is set, and never into pieces shorter than
    ``least_piece`` to fill a gap; a cut piece has the share of loss tokens of its
    item, rounded up.
    """

    def __init__(self, limits: Limits, cut: bool = False, pool: int = 512, least_piece: int = 8):
        self.limits, self.cut, self.pool, self.least_piece = limits, cut, pool, least_piece
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.keys: list = []
        self.starts: list[int] = []
        self.sizes = np.zeros((2 * pool, 3))

    def add(self, key, tokens: int, loss_tokens: int, start: int = 0) -> None:
        size = np.array([tokens, 1, loss_tokens], float)
        if (size > self.room).any():
            raise ValueError(f"an item of {tokens} tokens, {loss_tokens} with loss, exceeds {self.limits}")
        n = len(self.keys)
        if n == len(self.sizes):
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
        self.keys.append(key)
        self.starts.append(start)
        self.sizes[n] = size

    def sequences(self, last: bool = False) -> Iterator[list[tuple[object, int, int]]]:
        """Closed sequences, while more items wait than the pool holds; all of them if ``last``."""
        while len(self.keys) > (0 if last else self.pool):
            yield self._one()

    def _take(self, i: int):
        """Removes item ``i``; the last one moves to its place."""
        n = len(self.keys) - 1
        out = self.keys[i], self.starts[i], int(self.sizes[i, 0])
        self.keys[i], self.starts[i], self.sizes[i] = self.keys[n], self.starts[n], self.sizes[n]
        self.keys.pop()
        self.starts.pop()
        return out

    def _one(self) -> list[tuple[object, int, int]]:
        left, out = self.room.copy(), []
        while self.keys and left[0] > 0:
            sizes = self.sizes[:len(self.keys)]
            score = np.where((sizes <= left).all(1), sizes @ (left / self.room ** 2), -1.0)
            i = int(score.argmax())
            if score[i] >= 0:
                left -= sizes[i]
                out.append(self._take(i))
                continue
            gap = int(left[0])
            if not self.cut or gap < self.least_piece or left[1] < 1:
                break
            i = int(sizes[:, 0].argmax())  # too long for the gap, so something of it stays
            tokens, _, loss = sizes[i]
            if tokens <= gap or (part := np.ceil(loss * gap / tokens)) > left[2]:
                break
            out.append((self.keys[i], self.starts[i], gap))
            self.starts[i] += gap
            self.sizes[i] = tokens - gap, 1, loss - part
            break
        return out


def text_encoder(v: Vocabulary) -> Callable[[str], bytes]:
    """Encodes texts with a byte-level vocabulary whose ids follow the order of its merges.

    ``tiktoken`` then gives the same ids several times faster, but cannot bear
    very long runs of white space.  Special tokens in a text count as such.
    """
    ranks, long_run = v.byte_ranks(), re.compile(rf"\s{{{_LONG_RUN}}}")
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=v.special)

    def encode(text: str) -> bytes:
        if len(text) > _LONG_RUN and long_run.search(text):
            return v.encode([text])[0]
        special = any(t in text for t in v.special)
        ids = encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    return encode


def pack_texts(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), separator: int = 0) -> DataFrame:
    """Pack all tokens of all texts of ``docs`` (``doc_id``, ``text``) into sequences.

    Each text becomes its tokens and one ``separator``; a null or empty text
    is the separator alone.  All tokens bear loss.  Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the text before it), ``length``, ``ids``
    (the tokens, array of int), ``ids_crc32`` (of them as little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence.  Repeated rows are packed each; other columns are ignored.
    """
    shared = broadcast_vocabulary(docs.sparkSession, tokenizer)
    end, full = int(separator).to_bytes(4, "little"), min(limits.tokens, limits.loss_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_encoder(vocabulary(shared)), Packer(limits, cut=True)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def closed(pieces) -> None:
            nonlocal sequence
            offset = 0
            for (doc, ids, before), start, length in pieces:
                part = ids[4 * (start - before):4 * (start - before + length)]
                rows.append((doc[0], start, length, part, zlib.crc32(part), doc[1], sequence, offset))
                offset += length
            sequence += 1

        def out() -> pa.RecordBatch:
            doc_ids, starts, lengths, parts, *others = list(zip(*rows)) or [()] * 8
            rows.clear()
            ends = np.cumsum([0, *lengths]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, kind), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), ids,
                 *(pa.array(c, pa.int64()) for c in others)],
                ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        kind = None
        for b in batches:
            kind = b.column(0).type
            for first, texts in text_runs(text_column(b)):
                for doc_id, ids in zip(b.column(0).slice(first, len(texts)).to_pylist(), map(encode, texts)):
                    ids += end
                    n = len(ids) // 4
                    rest = n - n % full
                    for start in range(0, rest, full):
                        closed([(((doc_id, n), ids, 0), start, full)])
                    if rest < n:
                        packer.add(((doc_id, n), ids[4 * rest:], rest), n - rest, n - rest, rest)
                for pieces in packer.sequences():
                    closed(pieces)
                yield out()
        if kind is not None:
            for pieces in packer.sequences(last=True):
                closed(pieces)
            yield out()

    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, start bigint, length bigint, ids array<int>, ids_crc32 bigint, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Pack whole instruction examples (``example_id``, ``tokens``, ``loss_tokens``), uncut.

    Returns ``example_id``, ``sequence_id`` and ``offset``.  Null sizes count
    as 0.  An example beyond a limit by itself raises ``ValueError``: cut or
    shorten it first.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, kind = Packer(limits), None
        sequence = TaskContext.get().partitionId() << 40

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for pieces in packer.sequences(last):
                offset = 0
                for key, _, length in pieces:
                    out.append((key, sequence, offset))
                    offset += length
                sequence += 1
            columns = list(zip(*out)) or [()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                ["example_id", "sequence_id", "offset"])

        for b in batches:
            kind = b.column(0).type
            for key, tokens, loss in zip(*(c.to_pylist() for c in b.columns)):
                packer.add(key, tokens or 0, loss or 0)
            yield rows(False)
        if kind is not None:
            yield rows(True)

    schema = f"example_id {dict(examples.dtypes)['example_id']}, sequence_id bigint, offset bigint"
    return examples.select("example_id", "tokens", "loss_tokens").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of at most 1024 tokens.

    The pieces are written with their tokens to the shared work folder; the
    rows returned describe what was written and leave the tokens there.
    ``tokenizer`` is a vocabulary file; by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    docs = read_corpus(spark, folder, "documents")
    return written(pack_texts(docs, tokenizer or default_vocabulary("byte_bpe_50k.json")), "packed").drop("ids")
