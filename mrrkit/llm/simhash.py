"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.components import component_roots
from mrrkit.llm.tables import staged, texts_of

#: Fingerprints in a tile; a comparison holds two tiles and a strip of their product.
TILE = 2048
STRIP = 256


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64 bits, each set when it is set in over half of the shingles' XXH64 values.

    Words are what ASCII white space separates, with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; a text without words has all bits 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], seed) for i, j in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        part = hashes[i:i + (1 << 14)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint as a signed long) of every document."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle, seed)
                    for text in batch.column("text").cast(pa.binary())]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "bits": pa.array(bits, pa.int64())})
    return texts_of(docs).mapInArrow(compute, "doc_id long, bits long")


def block_masks(radius: int) -> list[int]:
    """Masks of which two fingerprints within the radius agree on at least one.

    The 64 bits fall into radius + 2 blocks.  At most ``radius`` of them differ, so two
    whole blocks are equal; there is a mask for each pair of blocks.
    """
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _tiles(distinct: DataFrame, radius: int) -> DataFrame:
    """Tiles of at most TILE fingerprints that agree on a mask, in order of population count."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(block_masks(radius))])
    bucket = Window.partitionBy("mask", "key")
    place = F.row_number().over(bucket.orderBy("ones", "bits")) - 1
    return (distinct.select("bits", "node", F.bit_count("bits").alias("ones"), F.inline(keys))
            .withColumn("size", F.count("*").over(bucket)).where("size > 1")
            .withColumn("tile", F.floor(place / TILE))
            .groupBy("mask", "key", "tile")
            .agg(F.min("ones").alias("low"), F.max("ones").alias("high"),
                 F.first("size").alias("size"),
                 F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes")))


def _joined_labels(a: np.ndarray, b: np.ndarray | None, radius: int) -> np.ndarray:
    """Component labels of the fingerprints of one tile, or of two tiles end to end."""
    every = a if b is None else np.concatenate((a, b))
    other, shift = (a, 0) if b is None else (b, len(a))
    labels = np.arange(len(every))
    for top in range(0, len(a), STRIP):
        near = np.bitwise_count(a[top:top + STRIP, None] ^ other[None, :]) <= radius
        for i in np.flatnonzero(near.sum(axis=1) > (b is None)):
            met = np.unique(np.append(labels[np.flatnonzero(near[i]) + shift], labels[top + i]))
            if len(met) > 1:
                labels[np.isin(labels, met)] = met[0]
    return labels


def _compare(radius: int) -> Callable:
    """Link the fingerprints of tile pairs by exclusive-or and bit counts.

    From each pair come links that join what is connected in it, one a fingerprint at
    most, instead of all pairs within the radius.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[np.ndarray] = []
            columns = [batch.column(c) for c in ("bits", "nodes", "other_bits", "other_nodes")]
            for bits, nodes, other_bits, other_nodes in zip(*columns):
                a, ids = (x.values.to_numpy(zero_copy_only=False) for x in (bits, nodes))
                b = None
                if other_bits.is_valid:
                    b = other_bits.values.to_numpy(zero_copy_only=False)
                    ids = np.concatenate((ids, other_nodes.values.to_numpy(zero_copy_only=False)))
                labels = _joined_labels(a, b, radius)
                linked = np.flatnonzero(labels != np.arange(len(labels)))
                if len(linked):
                    ends.append(np.stack((ids[linked], ids[labels[linked]])))
            found = np.concatenate(ends, axis=1) if ends else np.empty((2, 0), np.int64)
            yield pa.record_batch({"a": pa.array(found[0]), "b": pa.array(found[1])})
    return compare


def near_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links that connect all fingerprints which differ in ``radius`` bits at most.

    ``distinct`` has one row per fingerprint: ``bits`` and the id ``node``.  Tiles whose
    population counts differ by more than the radius can't hold a link and are never
    compared.
    """
    tiles = staged(_tiles(distinct, radius), "tiles")
    none = F.lit(None).cast("array<bigint>")
    alone = tiles.where(F.size("bits") > 1).select(
        "bits", "nodes", none.alias("other_bits"), none.alias("other_nodes"))
    crowded = tiles.where(F.col("size") > TILE)
    a, b = crowded.alias("a"), crowded.alias("b")
    pairs = a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.tile") < F.col("b.tile"))
                   & (F.col("b.low") - F.col("a.high") <= radius))
    return alone.union(pairs.select("a.bits", "a.nodes", "b.bits", "b.nodes")).mapInArrow(
        _compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group of near copies of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are linked when their fingerprints differ in ``radius`` bits at most; a
    component is what links reach, named by its smallest doc_id.  Documents without
    words (null and empty texts too) have fingerprint zero and are linked like any
    other.  Rows that repeat a doc_id are each fingerprinted.  A row without id gets
    the component of its fingerprint, or null if no row with id has that fingerprint.
    An empty table gives an empty result.
    """
    marks = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null")
    roots = component_roots(near_links(distinct, radius))
    groups = distinct.join(roots, "node", "left").select(
        "bits", F.coalesce("root", "node").alias("component_id"))
    return marks.join(groups, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents without those that a near copy with a smaller doc_id replaces.

    All columns stay.  Rows without a doc_id can't be named by a verdict and stay.
    """
    dropped = near_duplicates(docs, shingle, radius).where("doc_id > component_id").select(
        F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
