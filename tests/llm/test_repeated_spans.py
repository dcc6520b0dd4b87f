"""Removal of repeated byte strings against brute force."""

import random

import numpy as np
import pytest

from mrrkit.llm import repeated_spans
from mrrkit.llm.repeated_spans import bucket_of, multikey_quicksort, without_repeats

SCHEMA = "doc_id long, text string, runs string, n long"


def plain_result(texts, length):
    """Go through all strings in order; what starts a second time is removed."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(string)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id] = (len(data), sum(gone), spans, kept)
    return result


def odd_texts():
    pick = random.Random(4)
    words = ["alpha", "Beta", "déjà", "vu", "x", "of", "the", "stone"]
    def prose(n):
        return " ".join(pick.choice(words) + str(pick.randrange(40)) for _ in range(n))
    passage, texts = prose(60), {}
    for i in range(60):
        start = pick.randrange(40)
        texts[i + 10] = prose(pick.randrange(50)) + passage[start * 5:][:pick.randrange(400)] + prose(9)
    for i in range(80, 90):  # near copies
        words_of = texts[20].split() + passage.split()
        words_of[pick.randrange(len(words_of))] = "changed"
        texts[i] = " ".join(words_of)
    texts |= {1: None, 2: "", 3: "a" * 900, 4: "ab" * 300, 5: "a" * 150, 6: passage, 7: passage,
              8: "short", 9: "long " * 30_000, 95: (prose(9000) + passage) * 2}
    return texts


@pytest.mark.parametrize("length, bucket", [(100, 500_000), (100, 300), (40, 1000), (20, 2000)])
def test_repeats_match_brute_force(spark, monkeypatch, length, bucket):
    monkeypatch.setattr(repeated_spans, "BUCKET", bucket)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash", 5) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in without_repeats(docs, length).collect()}
    assert got == plain_result(texts, length)


def test_rows_without_id_and_repeated_rows_stay(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame(
        [(None, text, "", 0), (None, text, "", 0), (4, text, "", 0), (4, text, "", 0), (5, text, "", 0)], SCHEMA)
    rows = sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect())
    assert rows == [(0, 0), (0, 0), (4, 0), (4, 0), (5, len(text))]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quicksort_and_splitters_follow_one_order():
    keys = np.random.default_rng(2).integers(-3, 3, (4, 30_000))
    keys[3] = np.random.default_rng(3).integers(0, 900, 30_000)
    order = multikey_quicksort(keys)
    expected = sorted(map(tuple, keys.T.tolist()))
    assert list(map(tuple, keys[:, order].T.tolist())) == expected
    splitters = np.array(expected[::4001]).T
    buckets = bucket_of(splitters, keys[:, order])
    assert buckets.tolist() == [sum(tuple(s) <= key for s in splitters.T.tolist()) for key in expected]
