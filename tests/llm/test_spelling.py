"""Spelling variants: equal to comparing all words with each other."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from mrrkit.llm import spelling
from mrrkit.llm.spelling import spelling_variants, word_counts


def _near(a, b):
    """Whether one insertion, deletion or replacement turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(rows, slip):
    total = Counter()
    for doc_id, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for word in re.findall("[A-Za-zÀ-ÿ]+", lower):
            drawn = crc32(f"{doc_id}:{word}".encode())
            if slip and drawn % slip == 0:
                word = word[:drawn % len(word)] + word[drawn % len(word) + 1:]
            total[word] += 1
    words = {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def _rows(seed):
    """Made-up words of few letters, so that many are near each other."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abÉé×"[:4], k=pick.randint(4, 8))) for _ in range(500)]
    words += ["ABabab" + "b" * 30_000, "ababab" + "b" * 30_001] * 2
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(500)] + [0.05] * 4, k=150)) for _ in range(60)]
    return [*enumerate(texts), (90, None), (91, ""), (92, "12, --"), (None, "aaaaa"), (3, texts[3])]


@pytest.mark.parametrize("slip, block, rows, crowd", [(0, 512, 50_000, 10_000), (7, 16, 100, 10_000), (7, 16, 60, 9)])
def test_equals_comparing_all_words(spark, monkeypatch, slip, block, rows, crowd):
    for name, value in (("BLOCK", block), ("ROWS", rows), ("CROWD", crowd)):
        monkeypatch.setattr(spelling, name, value)
    data = _rows(slip)
    docs = spark.createDataFrame([(i, t, "x") for i, t in data], "doc_id long, text string, word string")
    got = sorted(tuple(r) for r in spelling_variants(docs, slip).collect())
    assert len(got) > 100 and got == _expected([(i, t) for i, t in data], slip)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_counts(docs).count() == 0 and spelling_variants(docs, 97).count() == 0
