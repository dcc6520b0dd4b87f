"""Exact and near deduplication against brute force, with odd rows."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from mrrkit.llm import simhash
from mrrkit.llm.components import component_roots
from mrrkit.llm.exact_dedup import RadixTrie, exact_groups, without_copies
from mrrkit.llm.simhash import near_duplicates, one_per_group

SCHEMA = "doc_id long, text string, digest string, node long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in texts], SCHEMA)


def odd_texts():
    pick = random.Random(5)
    words = ["alpha", "Beta", "GAMMA", "déjà", "Ünit", "x"]
    texts = [(i, " ".join(pick.choices(words, k=pick.randint(0, 4)))) for i in range(10, 150)]
    return texts + [(1, None), (2, ""), (3, "  \t"), (4, "É"), (5, "é"), (6, "long " * 50_000),
                    (7, "LONG " * 50_000), (8, "same"), (9, "Same"), (9, "same")]


def test_trie_keeps_prefixes_apart():
    trie = RadixTrie()
    strings = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b"", b"abcdef", b"abcxyz"]
    for i, s in enumerate(strings):
        trie.insert(s, 100 - i)
    expected = defaultdict(list)
    for i, s in enumerate(strings):
        expected[s].append(100 - i)
    assert sorted(trie.terminals()) == sorted((min(v), len(v)) for v in expected.values())


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_groups_match_brute_force(spark, keep, pick):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").encode().lower()].append(i)
    expected = sorted(
        (i, pick(g), len(g), i == pick(g), hashlib.sha256(key).hexdigest())
        for key, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_groups(documents(spark, texts), keep).collect())) == expected


def test_exact_dedup_keeps_columns_and_unnamed_rows(spark):
    docs = documents(spark, [(1, "a"), (2, "A"), (3, "b"), (None, "a"), (None, None)])
    rows = without_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.digest, r.node) for r in rows) == [
        (0, "", "clash", 7), (0, "a", "clash", 7), (1, "a", "clash", 7), (3, "b", "clash", 7)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, radius):
    found = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if found[j] < found[i] and (marks[i] ^ marks[j]).bit_count() <= radius:
                    found[i], changed = found[j], True
    return found


@pytest.mark.parametrize("tile", [2048, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    pick = random.Random(3)
    base = [pick.choice("abcdefghijk") * pick.randint(1, 5) for _ in range(300)]
    texts = [t for t in odd_texts() if t[0] != 9]
    for i in range(200, 240):
        words = list(base)
        words[pick.randrange(300)] = f"w{i}"
        texts.append((i, " ".join(words)))
    marks = {i: plain_fingerprint(t) for i, t in texts}
    expected = plain_components(marks, 3)
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (f"{marks[i]:016x}", expected[i]) for i in marks}
    kept = {r.doc_id for r in one_per_group(documents(spark, texts)).collect()}
    assert kept == set(expected.values())


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, 501 + i) for i in range(50)] + [(7, 530), (7, 7)]
    links = spark.createDataFrame(chain + star, "x long, y long")
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(500, 551)}


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    for result in (exact_groups(docs), without_copies(docs), near_duplicates(docs), one_per_group(docs)):
        assert result.count() == 0
