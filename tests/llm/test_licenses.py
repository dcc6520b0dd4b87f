"""Licence scan against a plain comparison of every passage with every template."""

import random

from mrrkit.llm.licenses import TEXTS, licenses, pairs_of, templates, words_of

SCHEMA = "doc_id long, text string, plain string, found int"


KNOWN = [(name, set(pairs_of(text)), len(words_of(text))) for name, text in templates()]


def plain_licenses(text, least=0.8):
    words, passages = words_of(text or ""), []
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    for name, known, length in KNOWN:
        if len(known & set(pairs)) < least * len(known) / (2 - least):
            continue
        for first in range(len(pairs)):
            shared, others, best = set(), 0, (0,)
            for last in range(first, min(len(pairs), first + int(length * (2 - least) / least))):
                if pairs[last] in known:
                    shared.add(pairs[last])
                else:
                    others += 1
                weight = 3 * len(shared) - others - len(known)
                best = max(best, (2 * len(shared) / (len(shared) + others + len(known)), name, first, last, weight))
            if best[0] >= least:
                passages.append(best)
    kept = []
    for p in sorted(passages, key=lambda p: (p[4], p[1], p[0]), reverse=True):
        if all(p[3] < k[2] or k[3] < p[2] for k in kept):
            kept.append(p)
    return sorted({p[1] for p in kept})


def test_licenses_match_plain_comparison(spark):
    pick = random.Random(2)
    known = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "licensed UNDER the apache license, version 2.0",
             "This work is licensed under the GNU General Public License, version 3.", "under the sun", *TEXTS.values()]
    texts = [None, "", "\n\n", "x" * 200_000, "license " * 9000, "Licensed", "Copyright 2020 A\n\n" + TEXTS["MIT"]]
    for _ in range(60):
        words = pick.choice(known).split(" ")
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = pick.choice(["the", "license", "other"])
        texts.append("some prose here\n" + " ".join(words) + pick.choice(["", "\nmore", "\n\nmore"]))
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.licenses for r in licenses(docs).collect()}
    assert got == {i: plain_licenses(t) for i, t in enumerate(texts)}


def test_licences_inside_longer_documents(spark):
    expected = [
        ("This project is released under the MIT License. See the LICENSE file for details.", ["MIT"]),
        ("Licensed under the MIT License or the Apache License, Version 2.0, at your option.", ["Apache-2.0", "MIT"]),
        *[(TEXTS[name].replace(". ", ".\n\n"), [name]) for name in ("MIT", "GPL-3.0", "AGPL-3.0")],
        *[(text, [name]) for name, text in templates()[-9:]],
    ]
    around = " ".join(f"word{i} of the program" for i in range(400))
    docs = spark.createDataFrame(
        [(i, f"{around}\n\n{text}\n\n{around}", "", 0) for i, (text, _) in enumerate(expected)], SCHEMA)
    assert {r.doc_id: r.licenses for r in licenses(docs).collect()} == {i: e for i, (_, e) in enumerate(expected)}


def test_closest_template_is_named(spark):
    docs = spark.createDataFrame([(None, "Released under the MIT License", "", 0)] * 2, SCHEMA)
    assert [(r.doc_id, r.best, r.dice) for r in licenses(docs).collect()] == [(None, "MIT", 1.0)] * 2
    assert licenses(spark.createDataFrame([], SCHEMA)).count() == 0
