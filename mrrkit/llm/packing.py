"""Packing documents into training sequences, similar documents side by side.

A document's tokens are counted in a hashed vector, which a random projection reduces to
a few coordinates.  Documents are sorted by their place on the Hilbert curve through that
space, range by range, and cut into sequences in this order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mrrkit.llm.byte_pairs import byte_encoder
from mrrkit.llm.tables import staged, texts_of

#: Length of the hashed vectors, coordinates they are projected to, and bits of each.
FEATURES, DIMENSIONS, BITS = 1024, 4, 15
#: Texts encoded at a time.
ROWS = 500


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every row of grid coordinates below ``2 ** bits``.

    Coordinates are turned into those of the curve's transposed index from the highest
    bit down (Skilling, "Programming the Hilbert curve", 2004), then their bits are woven.
    """
    x = np.array(cells.T, np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= flips
    place = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit) & 1
    return place


def curve_places(documents: list[np.ndarray], seed: int = 11) -> np.ndarray:
    """Place on the curve of each document, given as its token ids."""
    counts = np.zeros((len(documents), FEATURES))
    for row, ids in zip(counts, documents):
        row += np.bincount(ids * np.uint32(2654435761) >> np.uint32(22), minlength=FEATURES)
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # A unit vector's projections are normally distributed: nearly all lie within 4 of 0.
    directions = np.random.default_rng(seed).standard_normal((FEATURES, DIMENSIONS))
    cells = (vectors @ directions + 4) / 8 * (1 << BITS)
    return hilbert_places(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def tokenised(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``place`` on the curve, and ``tokens``: the ids of a text and a closing 1.

    The ids are held as 16-bit numbers, half of what 32 bits would write and shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    if byte_encoder(vocabulary).end_of_text >= 1 << 16:
        raise ValueError("the vocabulary has more than 65,536 tokens")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shared.value)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = batch.slice(first, ROWS)
                ids = [np.append(encoder.encode(text), np.uint32(1))
                       for text in rows.column("text").to_pylist()]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "place": pa.array(curve_places(ids)),
                    "tokens": pa.array([x.astype("<u2").tobytes() for x in ids], pa.binary())})

    return texts_of(docs).mapInArrow(encode, "doc_id long, place long, tokens binary")


def _fill(pieces: Iterable[tuple], sizes: Iterator[int]) -> Iterator[list[tuple]]:
    """Cut pieces (doc_id, start, ids, doc_tokens) where sequences of the given sizes end.

    Gives the pieces of one sequence after the other, each with its offset there.  The
    last sequence may fall short of its size.
    """
    size, filled, row = next(sizes), 0, []
    for doc_id, start, ids, total in pieces:
        while len(ids):
            part, ids = ids[:size - filled], ids[size - filled:]
            row.append((doc_id, start, part, total, filled))
            start, filled = start + len(part), filled + len(part)
            if filled == size:
                yield row
                size, filled, row = next(sizes, 0), 0, []
    if row:
        yield row


def _sequences(documents: Iterable[tuple], length: int) -> Iterator[list[tuple]]:
    """Full sequences; what is left at the end goes to shorter ones that need no padding."""
    for row in _fill(documents, repeat(length)):
        filled = sum(len(piece[2]) for piece in row)
        if filled == length:
            yield row
        else:
            powers = (1 << bit for bit in reversed(range(filled.bit_length())) if filled >> bit & 1)
            yield from _fill((piece[:4] for piece in row), powers)


def _pack(length: int) -> Callable:
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), batch.column("tokens")):
                ids = np.frombuffer(tokens.as_buffer(), "<u2")
                yield doc_id, 0, ids, len(ids)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, starts, parts, totals, offsets, sequences = zip(*rows)
        return pa.record_batch({
            "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
            "length": pa.array(map(len, parts), pa.int64()),
            "token_ids": pa.array([x.astype("<u4").tobytes() for x in parts], pa.binary()),
            "doc_tokens": pa.array(totals, pa.int64()), "sequence_id": pa.array(sequences, pa.int64()),
            "offset": pa.array(offsets, pa.int64())})

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        # Numbers of different partitions never meet.
        for number, row in enumerate(_sequences(documents(batches), length), TaskContext.get().partitionId() << 33):
            rows += [(*piece, number) for piece in row]
            if len(rows) >= ROWS:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)
    return pack


def packed(docs: DataFrame, vocabulary: bytes, length: int = 2048) -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens.

    Returns ``doc_id``, ``start`` and ``length`` of the piece in its document, its
    ``token_ids`` (little-endian 32-bit numbers), ``doc_tokens``, and ``sequence_id`` and
    ``offset`` where it lies.  Every document ends in token 1, so null and empty texts,
    packed like any other, have one token.  Documents are cut wherever a sequence is full.
    What is left at the end of each partition fills sequences whose lengths are powers of
    two, at most one of each, so nothing is padded.

    Documents are dealt out in ranges of their place on the curve and doc_id, so that
    copies of one text, which share a place, spread over many partitions.  Rows that
    repeat a doc_id are packed each.  An empty table gives an empty result.
    """
    tokens = staged(tokenised(docs, vocabulary), "tokens")
    ordered = tokens.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.mapInArrow(_pack(length), "doc_id long, start long, length long, token_ids binary, "
                              "doc_tokens long, sequence_id long, offset long")
