"""Byte-pair encoding and decoding of whole texts by speculation and verification.

The exact encoding of a word merges pairs by rank, one at a time.  Most words
do not need that: greedy longest match *proposes* tokens, and a proposal is
the exact encoding if every adjacent pair of its tokens is compatible, that
is, if no merge across their boundary could have happened before the merges
that built the two tokens.  Compatibility of all pairs of all new words of a
batch is tested at once on numpy arrays; only words with a failing pair are
merged exactly.  Distinct words are encoded once per worker and kept in a
bounded cache.

:func:`encode_texts` is the operator; :func:`document_tokens` the job.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession

from .corpus import read_corpus
from .textbytes import text_column

#: Stands for the end of a word inside token strings; never in byte-level text.
_END = "\ue000"
_FAR = np.int64(1) << 40
#: Words of more bytes are merged one by one.
_LONG = 256
#: White space as the tokenizers library sees it; Python also counts U+001C to U+001F.
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How byte-level tokenizers without a pattern of their own cut texts.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> str:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for
    characters from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


_BYTES = {b: c for b, c in enumerate(_byte_characters())}


class Vocabulary:
    """A BPE vocabulary in the JSON form of the ``tokenizers`` library.

    Supports byte-level BPE with or without an end-of-word suffix, the
    normalisers NFC, white-space replacement and lower case, and one split
    pattern.  Anything else raises ``ValueError``.
    """

    def __init__(self, source: str | bytes, most_cached: int = 700_000):
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain BPE models are supported")
        suffix = model.get("end_of_word_suffix") or ""
        self.end = _END if suffix else ""
        self._normalisers(spec.get("normalizer"))
        self._pattern(spec["pre_tokenizer"])
        own = (lambda t: t[:-len(suffix)] + _END if suffix and t.endswith(suffix) else t)
        self.ids = {own(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec.get("added_tokens", [])):
            raise ValueError("added tokens must match as they stand")
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for t, i in [*model["vocab"].items(), *self.special.items()]:
            self.tokens[i] = t
        self.joiner, self.byte_level = self._decoder(spec.get("decoder"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._merges([[own(x) for x in (m if isinstance(m, list) else m.split(" "))] for m in model["merges"]])
        self._rank_of: dict[int, int] = {}
        self.cache: dict[str, bytes] = {}
        self.most_cached = most_cached

    def _normalisers(self, spec: dict | None) -> None:
        steps = [] if spec is None else spec["normalizers"] if spec["type"] == "Sequence" else [spec]
        kinds = [s["type"] for s in steps]
        if set(kinds) - {"NFC", "Lowercase", "Replace"} or any(
                s["type"] == "Replace" and (s["pattern"], s["content"]) != ({"Regex": r"\s+"}, " ") for s in steps):
            raise ValueError(f"unsupported normalisers: {kinds}")
        self.nfc, self.lower = "NFC" in kinds, "Lowercase" in kinds

    def _pattern(self, spec: dict) -> None:
        steps = spec["pretokenizers"] if spec["type"] == "Sequence" else [spec]
        cuts = [s for s in steps if s["type"] == "Split"]
        level = [s for s in steps if s["type"] == "ByteLevel"]
        if len(level) != 1 or level[0]["add_prefix_space"] or len(cuts) + level[0]["use_regex"] != 1:
            raise ValueError("unsupported pre-tokenizer")
        if cuts and not (cuts[0]["invert"] and cuts[0]["behavior"] == "Removed"):
            raise ValueError("unsupported split behaviour")
        pattern = cuts[0]["pattern"]["Regex"] if cuts else BYTE_LEVEL
        pattern = pattern.replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]")
        self.words = regex.compile(pattern).findall
        self.drops_space = bool(cuts)

    @staticmethod
    def _decoder(spec: dict | None) -> tuple[str, bool]:
        if spec is None:
            return " ", False
        if spec["type"] == "ByteLevel":
            return "", True
        raise ValueError(f"unsupported decoder: {spec['type']}")

    def _merges(self, merges: list[list[str]]) -> None:
        n = len(self.tokens)
        self.rank = np.full(n, -1, np.int64)
        self.left, self.right = np.zeros(n, np.int64), np.zeros(n, np.int64)
        keys = np.empty(len(merges), np.int64)
        for r, (a, b) in enumerate(merges):
            made, x, y = self.ids[a + b], self.ids[a], self.ids[b]
            if self.rank[made] >= 0 or max(self.rank[x], self.rank[y]) >= r:
                raise ValueError("each token must come from one merge of earlier tokens")
            self.rank[made], self.left[made], self.right[made] = r, x, y
            keys[r] = x * n + y
        order = np.argsort(keys)
        self._pairs, self._pair_ranks = np.append(keys[order], _FAR), np.append(order, _FAR)
        self._made = np.flatnonzero(self.rank >= 0)[np.argsort(self.rank[self.rank >= 0])]
        single = [self.ids.get(c, -1) for c in map(chr, range(512))]
        ending = [self.ids.get(c + self.end, -1) for c in map(chr, range(512))]
        self._single, self._ending = np.array(single), np.array(ending)
        self._greedy = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self._greedy.add_word(token, i)
        self._greedy.make_automaton()
        self._length = np.zeros(n, np.int64)
        self._length[list(self.ids.values())] = [len(t) for t in self.ids]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; very large where there is none."""
        key = left * len(self.tokens) + right
        i = np.searchsorted(self._pairs, key)
        return np.where(self._pairs[i] == key, self._pair_ranks[i], _FAR)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the exact encoding of the joined text of two tokens keeps them apart.

        Undoes the merges next to the boundary, latest first.  At each step
        the two symbols that met there must not have had a merge that came
        before the next merge of either.  Of equal merges the leftmost comes
        first.
        """
        good = np.ones(len(left), bool)
        at, x, y = np.arange(len(left)), left.astype(np.int64), right.astype(np.int64)
        x_until, y_until = np.full(len(left), _FAR), np.full(len(left), _FAR)
        while len(at):
            r = self.pair_ranks(x, y)
            bad = (r < _FAR) & (r < x_until) & (r <= y_until)
            good[at[bad]] = False
            undo_x = self.rank[x] > self.rank[y]
            go = ~bad & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            x_until, y_until = np.where(undo_x, self.rank[x], x_until), np.where(undo_x, y_until, self.rank[y])
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            at, x, y, x_until, y_until = (v[go] for v in (at, x, y, x_until, y_until))
        return good

    def byte_ranks(self) -> dict[bytes, int]:
        """Ids by the bytes of their tokens, for encoders that merge by the lowest id.

        Only for vocabularies without an end-of-word suffix or normalisers
        whose ids are in the order of the merges.
        """
        own = np.array(sorted(self.ids.values()))
        if self.end or self.nfc or self.lower or self.drops_space or (np.diff(self.rank[own]) < 0).any():
            raise ValueError("ids do not stand for the order of merges")
        back = {ord(c): b for b, c in _BYTES.items()}
        return {t.translate(back).encode("latin-1"): i for t, i in self.ids.items()}

    def merged(self, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact encoding of words of at most ``sizes.max()`` bytes: lowest rank first, leftmost first.

        ``codes`` holds their byte characters one after another.  Every step
        merges one pair in each word that still has one.  Returns the tokens
        of all words and how many each has.
        """
        n, width, rows = len(sizes), int(sizes.max()), np.arange(len(sizes))
        inside = np.arange(width) < sizes[:, None]
        tokens = np.full((n, width), -1)
        tokens[inside] = self._single[codes]
        tokens[rows, sizes - 1] = self._ending[codes[np.cumsum(sizes) - 1]]
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = after - 2
        after[rows, sizes - 1] = width
        ranks = np.full((n, width), _FAR)
        inner = np.arange(1, width + 1) < sizes[:, None]
        ranks[inner] = self.pair_ranks(tokens[inner], tokens[:, 1:][inner[:, :-1]])
        while len(rows):
            at = ranks[rows].argmin(1)
            rank = ranks[rows, at]
            go = rank < _FAR
            rows, at, rank = rows[go], at[go], rank[go]
            gone = after[rows, at]
            tokens[rows, at] = self._made[rank]
            tokens[rows, gone], ranks[rows, gone], ranks[rows, at] = -1, _FAR, _FAR
            after[rows, at] = then = after[rows, gone]
            k = then < width
            before[rows[k], then[k]] = at[k]
            ranks[rows[k], at[k]] = self.pair_ranks(tokens[rows[k], at[k]], tokens[rows[k], then[k]])
            back = before[rows, at]
            k = back >= 0
            ranks[rows[k], back[k]] = self.pair_ranks(tokens[rows[k], back[k]], tokens[rows[k], at[k]])
        kept = tokens >= 0
        return tokens[kept], kept.sum(1)

    def merged_long(self, codes: np.ndarray) -> np.ndarray:
        """:meth:`merged` of one long word: a heap holds its pairs, so no step looks at the whole word."""
        if not self._rank_of:
            self._rank_of = dict(zip(self._pairs.tolist(), self._pair_ranks.tolist()))
        n, known, size, far = len(codes), self._rank_of.get, len(self.tokens), int(_FAR)
        own = self._single[codes]
        own[-1] = self._ending[codes[-1]]
        ranks = np.append(self.pair_ranks(own[:-1], own[1:]), _FAR)
        have = np.flatnonzero(ranks < _FAR)
        heap = (ranks[have] << 40 | have).tolist()
        heapify(heap)
        tokens, ranks, made = own.tolist(), ranks.tolist(), self._made.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, at = divmod(heappop(heap), 1 << 40)
            if ranks[at] != rank:  # merged or replaced since
                continue
            gone = after[at]
            tokens[at], tokens[gone], ranks[gone] = made[rank], -1, far
            after[at] = then = after[gone]
            if then < n:
                before[then] = at
            for x, y in ((before[at], at), (at, then)):
                if x >= 0:
                    ranks[x] = r = known(tokens[x] * size + tokens[y], far) if y < n else far
                    if r < far:
                        heappush(heap, r << 40 | x)
        tokens = np.array(tokens)
        return tokens[tokens >= 0]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words: propose, verify all pairs at once, merge the rest exactly."""
        mark = self.end or _END
        text = mark.join([w.encode("utf-8", "surrogatepass").decode("latin-1").translate(_BYTES) for w in words]) + mark
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(codes == ord(_END))
        starts = np.append(0, ends[:-1] + 1)
        found = np.fromiter((x for pair in self._greedy.iter_long(text) for x in pair), np.int64).reshape(-1, 2)
        token, word = found[:, 1], np.searchsorted(ends, found[:, 0])
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(token[inner] * len(self.tokens) + token[inner + 1], return_inverse=True)
        fine = self.compatible(pairs // len(self.tokens), pairs % len(self.tokens))[back]
        # A proposal that leaves a character out fails as well.
        bad = np.bincount(word, self._length[token], len(words)) != ends - starts + len(self.end)
        bad[word[inner[~fine]]] = True
        out = dict(zip(words, _cut(token, np.bincount(word, minlength=len(words)))))
        sizes, bad = (ends - starts)[bad], np.flatnonzero(bad)
        for i in bad[sizes > _LONG].tolist():
            out[words[i]] = self.merged_long(codes[starts[i]:ends[i]]).astype("<u4").tobytes()
        sizes, bad = sizes[sizes <= _LONG], bad[sizes <= _LONG]
        order = np.argsort(sizes, kind="stable")
        limit = 8
        while len(order):  # words of like length together, so little of the table is empty
            n = max(1, int(np.searchsorted(sizes[order], limit, "right")))
            if sizes[order[0]] <= limit:
                some, order = order[:n], order[n:]
                at = np.repeat(starts[bad[some]], sizes[some])
                run = np.arange(len(at)) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
                parts = _cut(*self.merged(codes[at + run], sizes[some]))
                out.update(zip([words[i] for i in bad[some].tolist()], parts))
            limit *= 2
        return out

    def chunks(self, text: str) -> list[str]:
        """A text cut at spaces into parts that the split pattern treats alike wherever they stand."""
        if self.nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lower:  # character by character: no final sigma
            text = text.replace("Σ", "σ").lower()
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if "  " in text or text.endswith(" "):  # runs of white space are cut by what follows them
            return self.words(text)
        first, *others = text.split(" ")
        return [first, *(" " + c for c in others)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = []
        for t in texts:
            if self.cut is not None and "<|" in t:
                parts.append([x if i % 2 else self.chunks(x) for i, x in enumerate(self.cut.split(t))])
            else:
                parts.append([self.chunks(t)])
        used = set().union(*(p for ps in parts for p in ps if isinstance(p, list)))
        if len(self.cache) + len(new := used - self.cache.keys()) > self.most_cached:
            self.cache, new = {}, used
        if new:
            pieces = dict(zip(new, map(self.words, new)))
            ids = self.learn(words) if (words := list(set().union(*pieces.values()))) else {}
            self.cache.update({chunk: b"".join([ids[w] for w in words]) for chunk, words in pieces.items()})
        known = self.cache.__getitem__
        return [b"".join([b"".join(map(known, p)) if isinstance(p, list) else pack("<I", self.special[p])
                          for p in ps]) for ps in parts]

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        strings = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if not self.byte_level:
            return self.joiner.join(strings)
        back = {ord(c): b for b, c in _BYTES.items()}
        return "".join(strings).translate(back).encode("latin-1").decode("utf-8", "replace")


def _cut(tokens: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Runs of tokens as little-endian unsigned 32-bit integers."""
    data, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


_loaded: dict[str, Vocabulary] = {}


def vocabulary(shared: Broadcast) -> Vocabulary:
    """The worker's copy of a broadcast vocabulary file, parsed once."""
    source = shared.value
    key = hashlib.sha256(source).hexdigest()
    if key not in _loaded:
        _loaded[key] = Vocabulary(source)
    return _loaded[key]


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Ship a vocabulary file (a few MB, whatever the corpus) to the executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def text_runs(column: pa.Array, most: int = 2 << 20) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` of runs of rows of about ``most`` characters; null is empty."""
    run, size, first = [], 0, 0
    for i, t in enumerate(column):
        t = t.as_py() or ""
        run.append(t)
        size += len(t)
        if size >= most:
            yield first, run
            run, size, first = [], 0, i + 1
    if run:
        yield first, run


def encode_texts(docs: DataFrame, tokenizer: str, ids: bool = True) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``n_tokens``, ``ids`` (array of int, unless ``ids`` is
    false), ``ids_sha256`` and ``decoded_sha256``: hashes of the ids as
    little-endian unsigned 32-bit integers and of the decoded text.  A null
    text counts as empty and has no tokens.  Repeated rows are encoded each.
    """
    shared = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(shared)
        for b in batches:
            for first, texts in text_runs(text_column(b)):
                coded = v.encode(texts)
                columns = {"doc_id": b.column(0).slice(first, len(texts)),
                           "n_tokens": pa.array([len(c) // 4 for c in coded], pa.int64())}
                if ids:
                    columns["ids"] = pa.array([np.frombuffer(c, "<i4") for c in coded], pa.list_(pa.int32()))
                columns["ids_sha256"] = pa.array([hashlib.sha256(c).hexdigest() for c in coded])
                columns["decoded_sha256"] = pa.array(
                    [hashlib.sha256(v.decode(c).encode("utf-8", "replace")).hexdigest() for c in coded])
                yield pa.RecordBatch.from_pydict(columns)

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens bigint, {'ids array<int>, ' if ids else ''}ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(tokens, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document: how many, and hashes of the ids and of the decoded text.

    ``tokenizer`` is a vocabulary file; by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    return encode_texts(read_corpus(spark, folder, "documents"), tokenizer or default_vocabulary("word_bpe_49k.json"), ids=False)


def default_vocabulary(name: str) -> str:
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
