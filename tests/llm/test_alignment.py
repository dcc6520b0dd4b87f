"""Token alignment: equal to cutting both tokenisations at every shared byte offset."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mrrkit.llm import alignment
from mrrkit.llm.alignment import aligned

VOCABULARIES = os.environ["TOKENIZER_DIR"]
TEXTS = ["the cat sat on the mat", "", None, " leading space  and two", "a▁b is not spelled by pieces", "a <|endoftext|> b </s>",
         "日本語のテキスト、空白なし" * 30, "👩‍👩‍👧 \x00\x01 é\tx\n\n", "the cat sat", "internationalization " * 200,
         "=" * 3000, "the cat", "nothing" * 400]


def _byte_of_letter():
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def _expected(texts):
    byte_level = Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    letters = _byte_of_letter()
    groups = []
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        spelled = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        other = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
                 else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(spelled), b"".join(other)} != {(" " + text).encode()}:
            groups.append([])
            continue
        ends, other_ends = list(accumulate(map(len, spelled))), list(accumulate(map(len, other)))
        cut = {end: ([], []) for end in sorted(set(ends) & set(other_ends))}
        for side, (ids, stops) in enumerate(((a, ends), (b, other_ends))):
            for i, stop in zip(ids, stops):
                cut[min(c for c in cut if c >= stop)][side].append(i)
        groups.append(list(cut.values()))
    links = [[(x, y) for a, b in cuts for x in a for y in b] for cuts in groups]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    text = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in cuts) for cuts in groups]
    return [(i, sum(len(a) for a, _ in cuts), sum(len(b) for _, b in cuts), len(cuts), len(pairs),
             sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs),
             sha256(t.encode()).hexdigest() if cuts else "")
            for i, (cuts, pairs, t) in enumerate(zip(groups, links, text))]


@pytest.fixture(scope="module")
def vocabularies():
    return [open(os.path.join(VOCABULARIES, name), "rb").read()
            for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.mark.parametrize("frequent", [0, 40, 1_000_000])
def test_equals_cutting_at_every_shared_offset(spark, vocabularies, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, code string")
    got = sorted(tuple(r) for r in aligned(docs, *vocabularies).collect())
    assert got == _expected(TEXTS)


def test_odd_tables(spark, vocabularies):
    docs = spark.createDataFrame([(None, "no id"), (7, "twice"), (7, "twice")], "doc_id long, text string")
    rows = aligned(docs, *vocabularies).collect()
    assert sorted((r.doc_id for r in rows), key=str) == [7, 7, None]
    assert {r.count_sum for r in rows if r.doc_id == 7} == {2}
    assert aligned(docs.limit(0), *vocabularies).count() == 0


def test_long_groups_list_each_id_pair_once(vocabularies):
    windows = alignment.Aligner(*vocabularies).windows
    two, three = (int((lengths == n).argmax()) for lengths, n in ((windows._lengths, 2), (windows._other_lengths, 3)))
    other = alignment.OTHER + three
    windows.add([np.array(w, np.int32).tobytes() for w in ([two] * 30 + [other] * 20, [two] * 3 + [other] * 2)])
    assert windows.groups.tolist() == [10, 1] and windows.times.tolist() == [6] * 11
    assert windows.texts[1] == f"{two},{two},{two}|{three},{three};"
