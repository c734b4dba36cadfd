import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkrelay.llm import bpe, packing

WORDS, BYTES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_encoding_equals_the_tokenizers_library(path, odd_texts):
    rng = random.Random(5)
    letters = "aaabcde  '’sStTΣσςİıß\x1c\x85 🙂漢ー٣½<|>/w\n\t_-$%ﬁ"
    texts = [t or "" for t in odd_texts] + ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(3000)]
    with open(path, "rb") as f:
        vocabulary = bpe.Vocabulary(f.read(), most_cached=500)
    library = Tokenizer.from_file(path)
    for text, got, want in zip(texts, vocabulary.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(got, "<u4").tolist() == want.ids, text
        assert vocabulary.decode(got) == library.decode(want.ids, skip_special_tokens=False)


def test_encode_texts_hashes_ids_and_decoded_text(odd_docs, no_docs, odd_texts):
    library = Tokenizer.from_file(WORDS)
    rows = bpe.encode_texts(odd_docs, WORDS).collect()
    assert len(rows) == len(odd_texts) + 1 and bpe.encode_texts(no_docs, WORDS).count() == 0
    for r in rows:
        ids = library.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs, odd_texts):
    assert packing.pack_texts(no_docs, BYTES).count() == 0
    library = Tokenizer.from_file(BYTES)
    rows = packing.pack_texts(odd_docs.filter("doc_id > 0"), BYTES).collect()
    docs, sequences = {}, {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(docs) == set(range(1, len(odd_texts)))
    for doc_id, pieces in docs.items():
        ids, at = library.encode(odd_texts[doc_id], add_special_tokens=False).ids + [0], 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids == ids[at:at + p.length]
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024


def test_examples_are_packed_whole_within_all_limits(spark):
    rng = random.Random(1)
    sizes = [(i, n := rng.randint(1, 400), rng.randint(0, n)) for i in range(800)]
    limits = packing.Limits(tokens=512, segments=4, loss_tokens=300)
    sizes = [(i, n, min(k, 300)) for i, n, k in sizes]
    rows = packing.pack_examples(spark.createDataFrame(sizes, "example_id long, tokens long, loss_tokens long").coalesce(1), limits).collect()
    assert sorted(r.example_id for r in rows) == list(range(800))
    used = {}
    for r in rows:
        _, n, loss = sizes[r.example_id]
        used[r.sequence_id] = [a + b for a, b in zip(used.get(r.sequence_id, [0, 0, 0]), (n, 1, loss))]
    assert all(a <= 512 and b <= 4 and c <= 300 for a, b, c in used.values())
    least = max(sum(n for _, n, _ in sizes) / 512, len(sizes) / 4, sum(k for *_, k in sizes) / 300)
    assert len(used) < 1.15 * least + 2


def test_an_example_beyond_a_limit_is_refused():
    with pytest.raises(ValueError):
        packing.Packer(packing.Limits(10, 2, 10)).add("x", 11, 0)
