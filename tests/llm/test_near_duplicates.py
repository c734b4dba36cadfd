import random
import re
from collections import defaultdict

import pytest

from sparkrelay.llm.components import components
from sparkrelay.llm.near_duplicates import near_duplicates, one_of_each



def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = [shingle_set(t) for t in texts]
    home = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and home[i] != home[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(home[i], home[j]), min(home[i], home[j])
                home = [new if h == old else h for h in home]
    return [(len(s), h) for s, h in zip(sets, home)]


@pytest.mark.parametrize("block", [2_000_000, 3_000])
def test_groups_equal_brute_force(spark, odd_texts, block):
    """Copies with growing numbers of changed words: some link only through others."""
    rng = random.Random(3)
    words = [f"word{i}" for i in range(500)]
    texts = list(odd_texts)
    for _ in range(6):
        base = rng.choices(words, k=120)
        for k in range(45):
            copy = list(base)
            for _ in range(k % 9):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates(df, block).collect()}
    for i, (n, home) in enumerate(brute_force(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (n, home, home == i)


def test_odd_and_empty_tables(odd_docs, no_docs, odd_texts):
    assert near_duplicates(no_docs).count() == 0
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == len(odd_texts) + 1
    assert {r.component_id for r in rows if r.doc_id == 5} == {4}


def test_one_row_stays_of_repeated_rows_shared_ids_and_null_ids(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(40)) for k in "abcd")
    rows = [(5, a), (5, a), (3, a + " more"), (3, b), (2, b), (None, c), (None, c), (9, c), (None, d), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(3, a + " more"), (2, b), (9, c), (None, d), (None, None), (None, None)]
    assert sorted(map(tuple, one_of_each(docs).collect()), key=str) == sorted(kept, key=str)
    groups = near_duplicates(docs).collect()
    assert sorted((str(r.component_id) for r in groups)) == sorted(["3"] * 3 + ["2"] * 2 + ["9"] * 3 + ["None"] * 3)
    assert sum(r.kept for r in groups) == len(kept)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7), (1, 0)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    found = defaultdict(set)
    for r in got:
        found[r.component].add(r.node)
    assert found == {0: set(range(1, 201)), 1000: set(range(1001, 1300))}
