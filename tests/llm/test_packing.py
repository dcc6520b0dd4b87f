"""Packing: every token in one piece, sequences full, similar documents near each other."""

import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from mrrkit.llm import byte_pairs
from mrrkit.llm.packing import curve_places, hilbert_places, packed

VOCABULARIES = os.environ["TOKENIZER_DIR"]
TEXTS = ["the cat sat on the mat", "", None, "a <|endoftext|> mark inside", "é 日本語 👩‍👩‍👧 \x00", " " * 5000,
         "word " * 9000, "x" * 20_000]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_steps_to_neighbours(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    places = hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def _sequences(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    return [sorted(pieces, key=lambda r: r.offset) for pieces in found.values()]


@pytest.mark.parametrize("length", [16, 2048])
def test_every_token_lies_in_one_piece_and_nothing_is_padded(spark, ranks, length):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, place int")
    rows = packed(docs, ranks, length).collect()
    for pieces in _sequences(rows):
        filled = 0
        for r in pieces:
            assert r.offset == filled and len(r.token_ids) == 4 * r.length > 0
            filled += r.length
        assert filled == length or filled.bit_count() == 1 and filled < length
    library = Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS * 3):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}


def test_odd_tables(spark, ranks):
    docs = spark.createDataFrame([(None, "no id"), (7, "twice"), (7, "twice")], "doc_id long, text string")
    assert sorted((r.doc_id for r in packed(docs, ranks).where("start = 0").collect()), key=str) == [7, 7, None]
    assert packed(docs.limit(0), ranks).count() == 0


def test_similar_documents_lie_near_each_other():
    pick = np.random.default_rng(5)
    topics = [pick.integers(0, 50_000, 300, dtype=np.uint32) for _ in range(12)]
    documents = [pick.choice(topics[i % 12], 400) for i in range(600)]
    order = np.argsort(curve_places(documents))
    same = np.mean(order[1:] % 12 == order[:-1] % 12)
    assert same > 4 / 12  # a twelfth in any other order


def test_long_runs_of_space_are_split_off_without_changing_tokens(ranks, monkeypatch):
    encoder = byte_pairs.ByteEncoder(ranks)
    texts = ["a" + " " * 300 + "b\n\n c", "\n\t " * 200, " " * 120 + "<|endoftext|>" + " " * 99 + "x", "x" + "\n" * 150]
    plain = [encoder.encode(t).tolist() for t in texts]
    monkeypatch.setattr(byte_pairs, "LONG", 20)
    monkeypatch.setattr(byte_pairs, "LONG_SPACE", byte_pairs.re.compile(r"[\t\n ]{20,}"))
    assert [encoder.encode(t).tolist() for t in texts] == plain
    monkeypatch.undo()
    assert len(encoder.encode(" " * 3_000_000 + "x")) == len(encoder.encode(" " * 2999 + " x")) + 2_997_000
