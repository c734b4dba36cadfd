import random

import pytest

from sparkrelay.llm.spellings import group_spellings, letter_runs, near


def distance(a, b):
    """Edit distance by the whole table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(counts):
    """Every word against every other."""
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    close = {w: [v for v in words if abs(len(v) - len(w)) < 2 and distance(v, w) == 1] for w in words}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, n, len(close[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("common", [200, 2])
def test_groups_equal_brute_force(spark, common):
    rng = random.Random(3)
    counts = {}
    for base in ["".join(rng.choices("abé", k=rng.choice([6, 7, 8, 9, 12, 31, 32, 33, 34, 50]))) for _ in range(60)]:
        word, n = base, rng.choice([2, 30, 400])
        for _ in range(4):  # made-up misspellings of misspellings
            counts[word] = counts.get(word, 0) + n
            i, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:i] + rng.choice("abé") * (kind > 0) + word[i + (kind < 2):]
            n = max(1, n // rng.choice([1, 10, 12]))
    occurrences = spark.createDataFrame([(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")], "word string, n string")
    rows = group_spellings(occurrences, common=common).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(set(rows))
    assert set(map(tuple, rows)) == brute_force(counts)


def test_near_is_a_distance_of_one():
    words = ["", "a", "b", "ab", "ba", "aab", "aba", "abab", "baba"]
    assert all(near(v, w) == (distance(v, w) == 1) for v in words for w in words)


def test_runs_keep_accents_and_case_beyond_ascii(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "The ÉCOLE's x2y\tœuvre"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in letter_runs(docs).collect()] == ["the", "École", "s", "x", "y", "uvre"]
    assert group_spellings(letter_runs(no_docs)).collect() == []
    group_spellings(letter_runs(odd_docs)).collect()


def test_a_word_as_long_as_a_book(spark):
    long = "abcdefghij" * 20_000
    occurrences = spark.createDataFrame([(long,)] * 20 + [(long[:777] + long[778:],)] * 2, "word string")
    assert sorted((r.n, r.n_near, r.form == long) for r in group_spellings(occurrences).collect()) == [(2, 1, True), (20, 1, False)]


def test_shorter_words_are_refused(spark):
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([("abc",)], "word string"), least_letters=3)
