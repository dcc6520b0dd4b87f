"""Exact deduplication: compressed radix tries decide who owns each text."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.tables import texts_of


class _Node:
    __slots__ = ("label", "children", "owner", "count")

    def __init__(self, label: bytes, owner: int | None = None, count: int = 0):
        self.label, self.owner, self.count = label, owner, count
        self.children: dict[int, _Node] = {}


def _shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving so that slices are compared at C speed."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class RadixTrie:
    """Compressed trie over byte strings.

    The node where a string ends stores how often it was inserted and the id that
    owns it: the one that ``prefer`` (``min`` or ``max``) picks; null ids never win
    over others.
    """

    def __init__(self, prefer: Callable = min):
        self._root, self._prefer = _Node(b""), prefer

    def insert(self, key: bytes, owner: int | None, count: int = 1) -> None:
        node = self._root
        while key:
            child = node.children.get(key[0])
            if child is None:
                child = node.children[key[0]] = _Node(key)
                node, key = child, b""
                break
            if not key.startswith(child.label):
                cut = _shared_prefix(key, child.label)
                upper = _Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                node.children[key[0]] = child = upper
            node, key = child, key[len(child.label):]
        known = [x for x in (node.owner, owner) if x is not None]
        node.owner = self._prefer(known) if known else None
        node.count += count

    def terminals(self) -> Iterator[tuple[int | None, int]]:
        """Owner and count of each inserted string."""
        below = [self._root]
        while below:
            node = below.pop()
            if node.count:
                yield node.owner, node.count
            below.extend(node.children.values())


def _normalised(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes, bytes]]:
    """Id, text with A-Z in lower case as UTF-8, and SHA-256 of that text."""
    ids = batch.column("doc_id").to_pylist()
    for doc_id, text in zip(ids, batch.column("text").cast(pa.binary())):
        text = text.as_py().lower()
        yield doc_id, text, hashlib.sha256(text).digest()


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [digest for _, _, digest in _normalised(batch)]
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "digest": pa.array(digests, pa.binary())})


def _combiner(prefer: Callable) -> Callable:
    """Of the copies within one batch, send a single text on to the shuffle."""
    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for doc_id, text, digest in _normalised(batch):
                row = found.setdefault(digest, [text, doc_id, 0])
                row[1] = prefer((x for x in (row[1], doc_id) if x is not None), default=None)
                row[2] += 1
            texts, owners, counts = zip(*found.values()) if found else ((), (), ())
            yield pa.record_batch({
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "digest": pa.array(found, pa.binary()), "content": pa.array(texts, pa.binary()),
                "owner": pa.array(owners, pa.int64()), "copies": pa.array(counts, pa.int64())})
    return combine


def _trie_owners(prefer: Callable) -> Callable:
    """Insert each (length, hash) run of a sorted partition into a trie of its own.

    A run is a finished subtree once the next one begins: its owners are sent off
    and its memory is freed.  What is still to come waits in Spark's sort, which
    spills to disk, so a task holds the distinct texts of one run at most.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = [batch.column(c) for c in ("n_bytes", "digest", "content", "owner", "copies")]
            for row in zip(*columns):
                yield tuple(x.as_py() for x in row)

    def own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (_, digest), run in groupby(rows(batches), key=lambda row: row[:2]):
            trie = RadixTrie(prefer)
            for _, _, content, owner, copies in run:
                trie.insert(content, owner, copies)
            out += [(digest, owner, count) for owner, count in trie.terminals()]
            if len(out) >= 10_000:
                yield _owner_batch(out)
                out = []
        yield _owner_batch(out)
    return own


def _owner_batch(rows: list[tuple]) -> pa.RecordBatch:
    digests, owners, counts = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"digest": pa.array(digests, pa.binary()),
                            "keep_id": pa.array(owners, pa.int64()),
                            "group_size": pa.array(counts, pa.int64())})


def text_owners(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id``, ``group_size``.

    Texts are equal when their bytes are, after lower-casing A-Z.  ``keep`` says
    whether the ``smallest`` or the ``largest`` id owns a text.  Copies are combined
    within each input batch first, so a text that a third of all rows share reaches
    its partition once per batch, not once per row.
    """
    prefer = {"smallest": min, "largest": max}[keep]
    combined = texts_of(docs).mapInArrow(
        _combiner(prefer), "n_bytes long, digest binary, content binary, owner long, copies long")
    return (combined.repartition("n_bytes", "digest").sortWithinPartitions("n_bytes", "digest")
            .mapInArrow(_trie_owners(prefer), "digest binary, keep_id long, group_size long"))


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group of exact copies of every document.

    Returns ``doc_id``, ``keep_id`` (the document of the group that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text in lower case).

    Null texts count as empty, and empty texts form a group like any other.  Rows
    that repeat a doc_id count towards the size and share one verdict.  A row
    without id never owns a text that a row with id has; a group of such rows
    alone has a null ``keep_id``, and ``kept`` is false for a row without id.  An
    empty table gives an empty result.
    """
    digests = texts_of(docs).mapInArrow(_digests, "doc_id long, digest binary")
    return digests.join(text_owners(docs, keep), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents without those that an exact copy replaces; all columns stay.

    Rows without a doc_id can't be named by a verdict and stay.
    """
    dropped = exact_groups(docs, keep).where("not kept and doc_id is not null").select(
        F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
