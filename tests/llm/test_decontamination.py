"""Benchmark overlap against a brute-force search for every window."""

import hashlib
import random
import re

from mrrkit.llm.decontamination import benchmark_overlap, without_benchmark_text


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(docs, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield (doc_id, len(words), len(hit), len(found), digest,
               bool(hit) and 20 * len(hit) >= len(words))


def test_overlap_matches_brute_force(spark):
    pick = random.Random(11)
    vocabulary = ["the", "of", "Straße", "naïve", "x1", "Ωmega", "run", "cat", "a", "b2"]
    say = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    items = [(f"i{i}", " ".join(say(n))) for i, n in enumerate([3, 7, 12, 13, 14, 30, 40, 40])]
    items += [("i10", None), ("i11", " -- "), ("i12", items[5][1]), ("i2", items[2][1])]
    docs = [(1, None), (2, ""), (3, "?!"), (4, items[3][1].upper()), (5, items[0][1])]
    for i in range(6, 60):
        source = pick.choice(items[:8])[1].split()
        cut = pick.randint(0, len(source))
        docs.append((i, ", ".join(say(pick.randint(0, 300)) + source[cut // 3:] + say(5))))
    docs.append((60, " ".join(say(30_000))))
    docs.append((61, docs[-3][1]))
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs],
                                  "doc_id long, text string, span string, n_words int")
    tests = spark.createDataFrame(items, "item_id string, text string")
    got = {tuple(r) for r in benchmark_overlap(table, tests).collect()}
    assert got == set(plain_overlap(docs, items))
    kept = without_benchmark_text(table, tests)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in got if not r[5]}


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a b c")], "doc_id long, text string")
    tests = spark.createDataFrame([(None, "a b"), ("i", "b c")], "item_id string, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in benchmark_overlap(docs, tests).collect())
    assert found == [(0, 3, 0), (1, 3, 2)]
    assert [r.n_hit for r in benchmark_overlap(docs, tests.limit(0)).collect()] == [0, 0]
    assert benchmark_overlap(docs.limit(0), tests).count() == 0
