import datetime as dt
import hashlib
import random
from collections import Counter

import pytest

from sparkrelay.llm import fingerprints, url_filters


@pytest.mark.parametrize("ranges", [1, 7])
def test_fingerprints_follow_the_texts(spark, odd_texts, ranges):
    texts = odd_texts + ["abcdefgh" * 50, "abcdefgh" * 50]
    rows = fingerprints.fingerprint_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranges).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(got) == len(texts)
    prints = {}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        hashes = fingerprints.prefix_hashes(edited)
        assert r.edited_fingerprint == fingerprints.to_text(
            len(edited), hashes[fingerprints.places(len(edited))] % fingerprints._PRIME, fingerprints.anchors(hashes))
        prints.setdefault(r.fingerprint, set()).add(text)
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1) == (edited == text)
    assert all(len(t) == 1 for t in prints.values())
    assert got[4].near_next == 1 and got[3].near_next < 0.1 and 0.6 < got[3].near_edited <= 0.75


def test_likeness_is_the_share_of_common_passages(spark):
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghiklmnoprstuvw", k=6)) for _ in range(n))

    text, other = words(600), words(600)
    half = len(text) // 2
    pairs = [(text, "x" + text, 0.9, 1), (text, text[half:] + text[:half], 0.85, 1), (text, other[:half] + text[:half], 0.35, 0.55),
             (text, other, 0, 0.05), (text, text[:half] + "ä" + text[half + 1:], 0.85, 1)]
    texts = [t for a, b, _, _ in pairs for t in (a, b)]
    rows = {r.doc_id: r.near_next for r in fingerprints.fingerprint_texts(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, (_, _, least, most) in enumerate(pairs):
        assert least <= rows[2 * i] <= most, i


def test_spans_between_anchors_are_equal_where_their_characters_are():
    rng = random.Random(3)
    text = "".join(rng.choices("ab", k=900))
    hashes = fingerprints.prefix_hashes(text)
    own = fingerprints.anchors(hashes)
    at = [0, *own[0].tolist(), len(text)]
    spans, times = fingerprints._spans(len(text), int(hashes[-1] % fingerprints._PRIME), own, 0)
    passages = Counter(text[a:b] for a, b in zip(at, at[1:]))
    assert sorted(times.tolist()) == sorted(passages.values()) and len(passages) > 10
    assert sorted((spans >> 31).tolist()) == sorted(map(len, passages))


def test_fingerprints_of_odd_tables(odd_docs, no_docs):
    assert fingerprints.fingerprint_texts(no_docs).count() == 0
    assert fingerprints.fingerprint_texts(odd_docs).count() == odd_docs.count()


def test_captures_meet_the_entries_of_their_time(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    entries = spark.createDataFrame(
        [("ads", "Bad.example", day(5), True), ("ads", "bad.example", day(10), False), ("spam", "www.bad.example", day(8), True),
         ("ads", None, day(1), True), ("ads", "bad.example", day(5), True)], "list string, domain string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame(
        [(1, "http://bad.example/", day(4)), (2, "http://bad.example/", day(5)), (3, "https://u@WWW.bad.example.:80/x", day(9)),
         (4, "http://bad.example/", day(10)), (5, "http://notbad.example/", day(6)), (6, None, day(6)), (7, "http://bad.example", None),
         (2, "http://bad.example/", day(5))], "page_id long, url string, fetched_at timestamp")
    rows = url_filters.filter_captures(captures, entries).collect()
    assert sorted((r.page_id, r.kept, r.list) for r in rows if not r.kept) == [(2, False, "ads"), (2, False, "ads"), (3, False, "spam")]
    assert len(rows) == 8
    assert url_filters.filter_captures(captures.limit(0), entries).count() == 0
    assert url_filters.filter_captures(captures, entries.limit(0)).filter("kept").count() == 8
