import os
import random

import numpy as np
import pytest
from small_corpora import frame
from tokenizers import Tokenizer

from sparkrelay.llm.bpe import Vocabulary
from sparkrelay.llm.packing import pack_texts
from sparkrelay.llm.quality_rules import measured

FOLDER = os.environ["TOKENIZER_DIR"]


def ids(name, text):
    t = Tokenizer.from_file(os.path.join(FOLDER, name))
    t.no_truncation()
    t.no_padding()
    return t.encode(text, add_special_tokens=False).ids


def test_a_million_different_words_hold_no_repeated_window(spark):
    docs = frame(spark, [" ".join(map(str, range(1_200_000))), " ".join(map(str, range(1_100_000))) + " 0 1 2"])
    rows = {r.doc_id: r.rules for r in measured(docs).collect()}
    assert rows[0].n_words == 1_200_000
    assert (rows[0].n_repeat_words, rows[1].n_repeat_words) == (0, 6)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_words_have_the_exact_tokens(name):
    with open(os.path.join(FOLDER, name), "rb") as f:
        v = Vocabulary(f.read())
    rng = random.Random(4)
    for n in (255, 256, 257, 3000, 60_000):
        for letters in ("abcdefghinorst", "ab", "é"):
            word = "".join(rng.choices(letters, k=n))
            assert np.frombuffer(v.encode([word])[0], "<u4").tolist() == ids(name, word)


def test_a_million_spaces_are_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    pieces = pack_texts(frame(spark, [text, "c"]), os.path.join(FOLDER, "byte_bpe_50k.json")).filter("doc_id = 0").orderBy("start").collect()
    assert [i for p in pieces for i in p.ids] == [*ids("byte_bpe_50k.json", text), 0]
