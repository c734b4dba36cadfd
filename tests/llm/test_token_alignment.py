import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkrelay.llm.perfect_hash import PerfectHash
from sparkrelay.llm.token_alignment import align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def token_bytes(first, second):
    """Functions from an id to its bytes, for both tokenizers."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    back = {chr(b if b in own else next(others)): b for b in range(256)}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
    return lambda i: bytes(back[c] for c in first.id_to_token(i)), piece


def spans(ids, to_bytes):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(to_bytes(i)), i))
        at = out[-1][1]
    return out


def brute_force(texts):
    """Every token of one tokenizer against every token of the other."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    of_a, of_b = token_bytes(first, second)
    counts, found = Counter(), []
    for t in texts:
        a, b = first.encode(" " + t, add_special_tokens=False).ids if t else [], second.encode(t) if t else []
        if not t or b"".join(map(of_b, b)) != (" " + t).encode():
            found.append(None)
            continue
        a, b = spans(a, of_a), spans(b, of_b)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)))
            start = end
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(counts[p] == most[p[1]] for p in f[3]), sum(counts[p] for p in f[3]),
             hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


@pytest.mark.parametrize("most, fan", [(4_000_000, 16), (200, 2)])
def test_alignment_equals_brute_force(spark, most, fan):
    rng = random.Random(12)
    parts = ["a", "b", " ", "  ", "\n", "\t", "\r\n", ";\r", "é", "漢", "▁", "<s>", "<|endoftext|>", "'s", "　", "\xa0", "🙂", "12", ".",
             "the", "\x00", "\x1c", "<0x0A>", "Word", " tokenizers", " unbelievable"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(600)] + [None, "", " ", "\n", "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = sorted(map(tuple, align_tokens(docs, *FILES, most=most, fan=fan).collect()))
    assert [r[1:] for r in rows] == brute_force(texts)


def test_odd_rows_and_very_long_runs(spark, odd_docs, no_docs):
    assert align_tokens(odd_docs, *FILES).count() == odd_docs.count()
    assert align_tokens(no_docs, *FILES).collect() == []
    long = spark.createDataFrame([(1, " " * 700_000), (2, "a" * 300_000), (None, "x")], "doc_id long, text string")
    rows = {r.doc_id: r for r in align_tokens(long, *FILES).collect()}
    assert rows[1].n_groups > 0 and rows[2].n_groups > 0 and rows[None].n_a == 1


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 50_000))
    for some in (keys, keys[:1], keys[:0]):
        h = PerfectHash.of(some)
        assert sorted(h(some).tolist()) == list(range(len(some)))
        assert h.size == len(some)
