"""Subword encoding: equal to the library without dropout, lossless with it."""

import os
import random
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from mrrkit.llm.subwords import PieceCoder, decoded, encoded, read_model

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "The quick brown fox, über alles; l'été!", "  two  spaces   and\ttabs\n\n", "a", " ", "日本語のテキスト",
    "emoji 👩‍👩‍👧 and \x00 bytes", "x▁y ▁", "<s> not special </s>", "internationalization " * 50, "=" * 3000,
]


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as f:
        return f.read()


@lru_cache
def shared_coder(dropout, seed):
    with open(PATH, "rb") as f:
        return PieceCoder(f.read(), dropout, seed)


def test_without_dropout_tokens_equal_the_library(model):
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model)
    for text in TEXTS:
        if "▁" not in text:  # the library turns this character into a space
            assert coder.encode(text) == library.encode(text), text


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=80), st.integers(0, 9))
def test_any_text_survives_with_dropout(text, key):
    coder = shared_coder(0.4, 3)
    assert coder.decode(coder.encode(text, key)) == text.encode()


def plain_merges(scores, part, skips):
    """Merge the best-scored neighbours, the leftmost first, until none are left; skipped ones wait for new neighbours."""
    parts, tried, turn = list(part), set(), 0
    while True:
        spots = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
        open_ = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                 if a + b in scores and (spots[i], spots[i + 2]) not in tried]
        if not open_:
            return parts
        _, i = min(open_)
        if turn in skips:
            tried.add((spots[i], spots[i + 2]))
        else:
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        turn += 1


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropped_merges_equal_a_plain_merge_loop(model, dropout):
    pieces, coder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model, dropout, 5)
    scores = {pieces.id_to_piece(i).replace("▁", " "): pieces.get_score(i)
              for i in range(pieces.get_piece_size()) if not pieces.is_byte(i)}
    texts = ["The internationalization of transportation, and reasonable representation." * 2,
             "", "sont entrés " + "re" * 60 + " ===== 日本x", "a"]
    tokens, sizes = coder.encode_all(texts, [4, 5, None, 7])
    expected, counts = [], []
    for text, key in zip(texts, [4, 5, None, 7]):
        parts, found = coder.split(text), []
        for part, place in zip(parts, coder.places([key], np.array([len(parts)]))):
            for piece in plain_merges(scores, part, coder.skipped_turns(place, 3 * len(part))):
                known = pieces.piece_to_id(piece.replace(" ", "▁"))
                found += [known] if known != pieces.unk_id() else [
                    pieces.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]
        expected += found
        counts.append(len(found))
    assert tokens.tolist() == expected and sizes.tolist() == counts


@settings(max_examples=150, deadline=None)
@given(st.text("aeinrst .=é", min_size=1, max_size=80), st.integers(0, 9))
def test_parts_merged_together_equal_parts_merged_alone(text, key):
    coder = shared_coder(0.3, 5)
    parts = coder.split(text)
    alone = [i for part, place in zip(parts, coder.places([key], np.array([len(parts)])))
             for i in coder.merge(part, coder.skipped_turns(place, 3 * len(part)))]
    assert coder.encode(text, key) == alone


def test_tokens_do_not_depend_on_what_is_remembered(model, monkeypatch):
    texts = ["some words and other words", "other texts with some words"] * 3
    once = [PieceCoder(model, 0.3, 1).encode(text, 2) for text in texts]
    monkeypatch.setattr("mrrkit.llm.subwords.REMEMBERED", 20)
    coder = PieceCoder(model, 0.3, 1)
    assert [coder.encode(text, 2) for text in texts] == once


def test_dropout_varies_by_seed_and_place_and_repeats(model):
    text = "internationalization of transportation " * 20
    one, same, other = (PieceCoder(model, 0.3, seed) for seed in (1, 1, 2))
    assert one.encode(text, 5) == same.encode(text, 5) != other.encode(text, 5)
    assert len(one.encode(text, 5)) > len(PieceCoder(model).encode(text))
    assert one.encode(text, 5) != one.encode(text, 6)


def test_every_merge_is_skipped_at_its_rate(model):
    coder, plain, pick = PieceCoder(model, 0.1, 17), PieceCoder(model), random.Random(4)
    for word in ("the", "and", "in", "international"):
        whole = plain.encode(word)
        apart = sum(coder.encode(word, key) != whole for key in range(10_000))
        drawn = ({turn for turn in range(40) if pick.random() < 0.1} for _ in range(10_000))
        expected = sum(plain.merge(" " + word, skips) != whole for skips in drawn)
        assert expected > 500 and abs(apart - expected) < 250, word
    assert len({tuple(coder.encode(word, key)) for key in range(1000)}) > 20


def test_tables_round_trip(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(90, None, 1), (91, "", 1), (None, "no id", 1), (0, TEXTS[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    model = read_model(spark, PATH)
    tokens = encoded(docs, model, dropout=0.2, seed=8)
    assert all(r.lossless and r.n_tokens == len(r.token_ids) for r in tokens.collect())
    back = sorted(((r.doc_id, r.text) for r in decoded(tokens, model).collect()), key=str)
    assert back == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert encoded(docs.limit(0), model).count() == 0
