"""Words that differ by one letter, and the common form that each rare one stands for.

Words are indexed by grams of variable length.  A gram starts at every letter
and has three letters; where those are common among the words, it goes on, up to
six.  Only grams that are common themselves need a dictionary to tell, so it is
pruned to them and stays small.

One edit of a word changes the grams around it and no others, so a word with at
most ``k`` grams in any such place keeps one of its ``k + 1`` rarest grams, and so
does the word it turns into.  An unchanged gram also pins the word on one side:
all before it, or all after it, is equal as well.  Words are listed under these
sides.  Within a list the rest of each word is compared with one letter left out,
which finds all near pairs in linear time.  A gram that is common even at six letters
would have a long list; its words are listed one by one under what is left when a
letter goes.  Every pair found is verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus, written
from .textbytes import mixed

#: Letters of the shortest and the longest gram.
_SHORT, _LONG = 3, 6
#: A gram is common in more words than this; of common grams the dictionary has so many (12 MB), the most frequent.
_COMMON, _DICTIONARY = 200, 750_000
#: Words of more letters are pinned by their halves: those are rare.
_LONG_WORD = 32
_BASE = 0x9E3779B97F4A7C15


def letter_runs(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """All runs of ``letters`` in whole texts, A to Z in lower case: ``doc_id``, ``word``."""
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class Letters:
    """Hashes of parts of words, and of words without one letter."""

    def __init__(self, words: list[str]):
        self.size = np.array([len(w) for w in words], np.int64)
        self.end = np.cumsum(self.size)
        self.start = self.end - self.size
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(codes) + 1
        self._up, self._down = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]))
                                for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(mixed(codes + np.uint64(1)) * self._up[:-1], out=self._sums[1:])

    def part(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of letters ``a`` to ``b``, counted over all words."""
        return (self._sums[b] - self._sums[a]) * self._down[a]

    def without(self, start: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``start`` to ``end`` without the letter ``at``."""
        return self.part(start, at) + self.part(at + 1, end) * self._up[at - start]


def _gram(x: Letters, at: np.ndarray, size: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of grams; the end of a word counts as a letter."""
    stop = at + size
    return mixed(x.part(at, np.minimum(stop, end)) ^ np.where(stop > end, np.uint64(_BASE), np.uint64(0))).view(np.int64)


def _all_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the grams of all lengths, each once a word."""
    for b in batches:
        x = Letters(b.column(0).to_pylist())
        word = np.repeat(np.arange(len(x.size)), np.where(x.size > _LONG_WORD + 1, 0, x.size))
        at = np.arange(len(word)) - np.repeat(np.cumsum(w := np.bincount(word, minlength=len(x.size))) - w, w) + x.start[word]
        found = []
        for q in range(_SHORT, _LONG + 1):
            own = at + q <= x.end[word] + 1
            found.append(np.column_stack([word[own], _gram(x, at[own], np.full(own.sum(), q), x.end[word[own]])]))
        grams, n = np.unique(np.unique(np.concatenate(found), axis=0)[:, 1], return_counts=True)
        yield pa.RecordBatch.from_pydict({"gram": grams, "n": n})


def common_grams(words: DataFrame, common: int = _COMMON, most: int = _DICTIONARY) -> np.ndarray:
    """Hashes of grams that stand in more than ``common`` words and how many, sorted by hash; at most ``most``."""
    counts = words.select("word").mapInArrow(_all_grams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    found = counts.filter(F.col("n") > common).orderBy(F.desc("n"), "gram").limit(most).toArrow()
    grams, n = found["gram"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(grams)
    return np.stack([grams[order], n[order]])


def _frequency(grams: np.ndarray, dictionary: np.ndarray) -> np.ndarray:
    """In how many words each gram stands; 0 for those that aren't common."""
    if not dictionary.shape[1]:
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(dictionary[0], grams), dictionary.shape[1] - 1)
    return np.where(dictionary[0][at] == grams, dictionary[1][at], 0)


def rarest_grams(x: Letters, dictionary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Grams of each word of which one outlasts any edit: word, first letter, end, frequency."""
    word = np.repeat(np.arange(len(x.size)), x.size)
    at, end = np.arange(len(word)), x.end[word]
    size = np.minimum(_SHORT, end + 1 - at)
    gram = _gram(x, at, size, end)
    n = _frequency(gram, dictionary)
    while len(grow := np.flatnonzero((n > 0) & (size < np.minimum(_LONG, end + 1 - at)))):
        size[grow] += 1
        gram[grow] = _gram(x, at[grow], size[grow], end[grow])
        n[grow] = _frequency(gram[grow], dictionary)
    # The most grams that one place of the word lies in; the end is a place.
    cover = np.zeros(len(word) + len(x.size) + 1, np.int64)
    np.add.at(cover, at + word, 1)
    np.add.at(cover, at + word + size, -1)
    changed = np.maximum.reduceat(np.cumsum(cover), x.start + np.arange(len(x.size)))
    order = np.lexsort((gram, n, word))
    new = np.ones(len(order), bool)
    new[1:] = (gram[order][1:] != gram[order][:-1]) | (word[order][1:] != word[order][:-1])
    rank = np.cumsum(new)
    rank -= rank[x.start[word[order]]]
    kept = order[rank <= changed[word[order]]]
    return word[kept], at[kept], np.minimum(at + size, end + 1)[kept], n[kept]


def _sides(batches: Iterator[pa.RecordBatch], dictionary: Broadcast) -> Iterator[pa.RecordBatch]:
    """Lists that each word belongs to: ``key``, ``low`` and ``high`` (where a letter may differ), ``word``, ``n``.

    ``low`` is -1 where the key stands for the word without a letter, or for all of it.
    """
    for b in batches:
        words = b.column(0).to_pylist()
        x, out = Letters(words), []

        def put(word, key, low, high, kind):
            out.append((word, mixed(key ^ np.uint64(kind)).view(np.int64), low, high))

        short = np.flatnonzero(x.size <= _LONG_WORD + 1)
        if len(short):
            y = Letters([words[i] for i in short.tolist()])
            word, at, stop, n = rarest_grams(y, dictionary.value)
            start, end, rare = y.start[word], y.end[word], n == 0
            k = rare & (stop <= end)
            put(short[word[k]], y.part(start[k], stop[k]), (stop - start)[k], (end - start)[k], 1)
            put(short[word[rare]], y.part(at[rare], end[rare]), 0 * at[rare], (at - start)[rare], 2)
            # Common grams: letters after the first of them and before the last may differ.
            low, high = y.end.copy(), y.start.copy()
            np.minimum.at(low, word[~rare], stop[~rare])
            np.maximum.at(high, word[~rare], at[~rare])
            every = np.repeat(np.arange(len(short)), y.size)
            letter = np.arange(len(every))
            some = np.bincount(word[~rare], minlength=len(short)) > 0
            go = some[every] & ((letter >= low[every]) | (letter < high[every]))
            every, letter, whole = every[go], letter[go], np.flatnonzero(some)
            put(short[every], y.without(y.start[every], letter, y.end[every]), -1 + 0 * every, 0 * every, 3)
            put(short[whole], y.part(y.start[whole], y.end[whole]), -1 + 0 * whole, 0 * whole, 3)
        long = np.flatnonzero(x.size >= _LONG_WORD)
        for half in (x.size[long] // 2, (x.size[long] - 1) // 2):
            put(long, x.part(x.start[long], x.start[long] + half), half, x.size[long], 4)
            put(long, x.part(x.end[long] - half, x.end[long]), 0 * half, x.size[long] - half, 5)
        word, key, low, high = (np.concatenate(c) for c in zip(*out))
        yield from pa.table({"key": key, "low": low.astype(np.int32), "high": high.astype(np.int32),
                             "word": b.column(0).take(pa.array(word)), "n": b.column(1).take(pa.array(word))}).to_batches(20_000)


def whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, put together so that none of its values is cut."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if b.num_rows:
            key = b.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield pa.Table.from_batches([*held, b.slice(0, cut)])
                held = []
            held.append(b.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes two words equal; equal ones aren't near."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each list, in both directions."""
    for t in whole_lists(batches):
        key = t["key"].to_numpy()
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        t = t.filter(pa.array(same[1:] | same[:-1])).combine_chunks()
        if not t.num_rows:
            continue
        code = t["word"].combine_chunks().dictionary_encode()
        words, word, n = code.dictionary.to_pylist(), code.indices.to_numpy(), t["n"].to_numpy()
        key, low, high = (t[c].to_numpy() for c in ("key", "low", "high"))
        x = Letters(words)
        listed = np.flatnonzero(low >= 0)
        row = np.repeat(listed, (high - low)[listed])
        at = np.arange(len(row)) - np.repeat(np.cumsum(s := (high - low)[listed]) - s, s) + low[row] + x.start[word[row]]
        rest = np.concatenate([x.without(x.start[word[row]], at, x.end[word[row]]), x.part(x.start[word[listed]], x.end[word[listed]])])
        rows = np.concatenate([row, listed, np.flatnonzero(low < 0)])
        rest = np.concatenate([mixed(rest ^ key[rows[:len(rest)]].view(np.uint64)), key[low < 0].view(np.uint64)])
        order = np.argsort(rest)
        rest, own, found, k = rest[order], word[rows[order]].astype(np.int64), [], 1
        while len(i := np.flatnonzero(rest[k:] == rest[:-k])):  # rows at a distance of k in the same place
            a, b = np.minimum(own[i], own[i + k]), np.maximum(own[i], own[i + k])
            found.append(np.unique((a << 32 | b)[a != b]))
            k += 1
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        pairs = [(a, b) for a, b in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()) if near(words[a], words[b])]
        if pairs:
            count = np.zeros(len(words), np.int64)
            count[word] = n
            a, b = np.array(pairs).T
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            yield pa.RecordBatch.from_pydict({
                "word": code.dictionary.take(pa.array(a)), "near": code.dictionary.take(pa.array(b)), "near_n": count[b]})


def near_words(words: DataFrame, common: int = _COMMON) -> DataFrame:
    """All pairs of distinct ``words`` (``word``, ``n``) one letter apart, both ways: ``word``, ``near``, ``near_n``.

    Words have seven letters or more: each then keeps a gram whatever letter changes.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(common_grams(words, common))
    lists = words.select("word", "n").mapInArrow(
        lambda batches: _sides(batches, dictionary), "key bigint, low int, high int, word string, n bigint")
    return lists.repartition("key").sortWithinPartitions("key").mapInArrow(
        _pairs, "word string, near string, near_n bigint").distinct()


def group_spellings(occurrences: DataFrame, least_letters: int = 7, least: int = 2, ratio: int = 10,
                    common: int = _COMMON) -> DataFrame:
    """Group the words of ``occurrences`` (``word``, a row each time it stands somewhere) by spelling.

    Words with at least ``least_letters`` letters (7 or more) and ``least`` occurrences have a row:
    ``word``, ``n``, ``n_near`` (words one letter apart), ``form`` (the most frequent of those, the first in
    code-point order of equal ones, if at least ``ratio`` times as frequent), ``form_n`` and ``root``, where
    forms of forms lead to; the word itself if it has none.  Null words don't count; other columns are ignored.
    """
    if least_letters <= _LONG:
        raise ValueError(f"words need more than {_LONG} letters")
    words = written(occurrences.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                    .filter(F.col("n") >= least), "words")
    best = near_words(words, common).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    big = -F.col("best.less") >= ratio * F.col("n")
    rows = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(big, F.col("best.near")).alias("form"),
        F.when(big, -F.col("best.less")).alias("form_n")), "forms")

    # Each step at least doubles how far a word has come; each form is ``ratio`` times as frequent as the last.
    roots = rows.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    furthest, reach = rows.agg(F.max("form_n")).first()[0] or 0, 1
    while least * ratio ** (reach + 1) <= furthest:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return rows.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling groups of the words of all documents."""
    return group_spellings(letter_runs(read_corpus(spark, folder, "documents")))
