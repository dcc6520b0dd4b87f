"""Aligning the tokens of two vocabularies over the same texts.

Both tokenisations of a text spell the same bytes.  Wherever tokens of both end at the same
byte, the text is cut; the tokens between two cuts form a group and count as linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.byte_pairs import byte_encoder
from mrrkit.llm.tables import staged, texts_of

#: Windows up to this many tokens are remembered, and so many of them.
REMEMBERED_TOKENS, REMEMBERED = 24, 150_000
#: Added to the ids of the piece vocabulary where both stand side by side.
OTHER = 1 << 24
#: Id pairs whose counts travel to every task, the most frequent ones: 12 MB.
FREQUENT = 1_000_000
ROWS = 500


class _Windows:
    """Alignments of windows, worked out once each.

    A window is the packed ids of one vocabulary and, marked by OTHER, those of the other.
    Every window gets a number.  Under it are kept its groups as text, how many they are,
    and where its linked id pairs lie in ``codes`` and ``times``.
    """

    def __init__(self, lengths: np.ndarray, other_lengths: np.ndarray):
        self._lengths, self._other_lengths = lengths, other_lengths
        self._marked = [f"{i}{mark}" for i in range(max(len(lengths), len(other_lengths))) for mark in ",|;"]
        self.clear()

    def clear(self) -> None:
        self.numbers, self.texts = {}, []
        self.groups, self.codes, self.times = (np.zeros(0, np.int64) for _ in range(3))
        self.firsts = np.zeros(1, np.int64)

    def add(self, windows: list[bytes]) -> None:
        """Align windows and append what is kept of them.

        The sides of a window spell equally many bytes, so all can be laid end to end.
        """
        tokens = np.frombuffer(b"".join(windows), np.int32).astype(np.int64)
        stops = np.cumsum([len(w) // 4 for w in windows])
        other = tokens >= OTHER
        ids, others = tokens[~other], tokens[other] - OTHER
        ends, other_ends = np.cumsum(self._lengths[ids]), np.cumsum(self._other_lengths[others])
        shared = np.intersect1d(ends, other_ends, assume_unique=True)
        last, other_last = np.searchsorted(ends, shared), np.searchsorted(other_ends, shared)
        group = np.repeat(np.arange(len(shared)), np.diff(last, prepend=-1))
        other_group = np.repeat(np.arange(len(shared)), np.diff(other_last, prepend=-1))

        marked, marked_others = ids * 3, others * 3
        marked[last] += 1
        marked_others[other_last] += 2
        text = np.empty(len(ids) + len(others), np.int64)
        text[np.arange(len(ids)) + np.concatenate(([0], other_last + 1))[group]] = marked
        text[np.arange(len(others)) + last[other_group] + 1] = marked_others
        words = list(map(self._marked.__getitem__, text.tolist()))
        self.texts += ["".join(words[i:j]) for i, j in pairwise([0, *stops.tolist()])]

        # Each id once a group, so that a long group has no more links than distinct pairs.
        (found, n), (other_found, m) = (np.unique(g << 32 | x, return_counts=True)
                                        for g, x in ((group, ids), (other_group, others)))
        sizes = np.bincount(other_found >> 32, minlength=len(shared))
        firsts = np.cumsum(sizes) - sizes
        left = np.repeat(np.arange(len(found)), sizes[found >> 32])
        right = np.arange(len(left)) - np.repeat(np.cumsum(sizes[found >> 32]) - sizes[found >> 32] - firsts[found >> 32],
                                                 sizes[found >> 32])
        low = (1 << 32) - 1
        codes = (found[left] & low) * len(self._other_lengths) + (other_found[right] & low)
        window = np.searchsorted(np.cumsum(~other)[stops - 1], last, "right")
        linked = np.bincount(window[found[left] >> 32], minlength=len(windows))
        self.groups = np.append(self.groups, np.bincount(window, minlength=len(windows)))
        self.firsts = np.append(self.firsts, self.firsts[-1] + np.cumsum(linked))
        self.codes, self.times = np.append(self.codes, codes), np.append(self.times, n[left] * m[right])


class Aligner:
    """Tokenises texts by two vocabularies and aligns the tokens.

    Both see a space before the text: the piece vocabulary adds it by itself.
    """

    def __init__(self, ranks: bytes, pieces: bytes):
        self._bytes = byte_encoder(ranks)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        spelled, other = self._bytes.token_bytes(), [self._piece_bytes(i) for i in range(len(self._pieces))]
        if len(spelled) * len(other) >= 1 << 31:
            raise ValueError("the vocabularies have too many id pairs for 32 bits")
        self._spelled_pieces = other
        self._lengths, self._other_lengths = (np.array([len(t) for t in x]) for x in (spelled, other))
        self._spaced, self._other_spaced = (np.array([t[:1] == b" " for t in x]) for x in (spelled, other))
        self.windows = _Windows(self._lengths, self._other_lengths)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        if self._pieces.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if self._pieces.is_control(i) or self._pieces.is_unknown(i):
            return b""
        return piece.replace("▁", " ").encode()

    def _packed_windows(self, ids: np.ndarray, others: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The tokens of both sides window by window, and where the windows end.

        Windows end before tokens of both sides that begin with the same space.
        """
        ends, other_ends = np.cumsum(self._lengths[ids]), np.cumsum(self._other_lengths[others])
        shared = np.intersect1d(ends[:-1][self._spaced[ids[1:]]], other_ends[:-1][self._other_spaced[others[1:]]],
                                assume_unique=True)
        stops = np.append(np.searchsorted(ends, shared) + 1, len(ids))
        other_stops = np.append(np.searchsorted(other_ends, shared) + 1, len(others))
        tokens = np.empty(len(ids) + len(others), np.int32)
        tokens[np.arange(len(ids)) + np.repeat(np.append(0, other_stops[:-1]), np.diff(stops, prepend=0))] = ids
        tokens[np.arange(len(others)) + np.repeat(stops, np.diff(other_stops, prepend=0))] = others + OTHER
        return tokens.tobytes(), stops + other_stops

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each text on either side, and how many windows it has; then all windows' numbers.

        A text has no tokens if it is empty or its pieces spell something else.
        """
        if len(self.windows.texts) >= REMEMBERED:
            self.windows.clear()
        ids, others = [np.zeros(0, np.int64)] * len(texts), [[]] * len(texts)
        for i, (text, pieces) in enumerate(zip(texts, self._pieces.encode(texts, num_threads=1))):
            spaced = " " + text
            if text and b"".join(map(self._spelled_pieces.__getitem__, pieces)) == spaced.encode():
                ids[i], others[i] = self._bytes.encode(spaced, marks=False), pieces  # bytes spell any text
        n_a, n_b = (np.array([len(x) for x in side]) for side in (ids, others))
        if not n_a.any():
            return n_a, n_b, np.zeros_like(n_a), np.zeros(0, np.int64)
        # Every text begins with a space on both sides, so that all can be cut at once.
        tokens, stops = self._packed_windows(np.concatenate(ids).astype(np.int64),
                                             np.fromiter(chain.from_iterable(others), np.int64))
        numbers, new, known, start = [], [], self.windows.numbers, 0
        for stop in (4 * stops).tolist():
            window = tokens[start:stop]
            number = known.get(window)
            if number is None:
                number = len(self.windows.texts) + len(new)
                new.append(window)
                if stop - start <= 4 * REMEMBERED_TOKENS:
                    known[window] = number
            numbers.append(number)
            start = stop
        if new:
            self.windows.add(new)
        ended = np.searchsorted(stops, np.cumsum(n_a + n_b), "right")
        return n_a, n_b, np.diff(ended, prepend=0), np.array(numbers)


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def _links(windows: _Windows, counts: np.ndarray, every: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The id pairs of each text, repeated ones once: text, pair code and how often it is linked."""
    sizes = windows.firsts[every + 1] - windows.firsts[every]
    places = np.arange(sizes.sum()) + np.repeat(windows.firsts[every] - np.cumsum(sizes) + sizes, sizes)
    texts = np.repeat(np.repeat(np.arange(len(counts)), counts), sizes)
    keys, which = np.unique(texts << 31 | windows.codes[places], return_inverse=True)
    times = np.bincount(which, windows.times[places], len(keys)).astype(np.int64)
    return keys >> 31, keys & (1 << 31) - 1, times


def token_groups(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """The aligned tokens of every document, for a byte-level and a piece vocabulary.

    Returns ``row`` (a key for the row), ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids in order), and each
    linked id pair once: ``codes`` (a * size of the piece vocabulary + b) and ``times``.
    Null and empty texts, and texts that the pieces don't spell, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(*shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = batch.slice(first, ROWS)
                n_a, n_b, counts, numbers = aligner.align(rows.column("text").to_pylist())
                windows, stops = aligner.windows, np.cumsum(counts).tolist()
                spelled = list(map(windows.texts.__getitem__, numbers.tolist()))
                texts, codes, times = _links(windows, counts, numbers)
                n_groups = np.diff(np.append(0, np.cumsum(windows.groups[numbers]))[[0, *stops]])
                ends = pa.array(np.searchsorted(texts, np.arange(len(rows) + 1)), pa.int32())
                yield pa.record_batch({
                    "row": pa.array(np.arange(row, row + len(rows))), "doc_id": rows.column("doc_id"),
                    "n_a": pa.array(n_a), "n_b": pa.array(n_b),
                    "n_groups": pa.array(n_groups),
                    "groups": pa.array(["".join(spelled[i:j])[:-1] for i, j in pairwise([0, *stops])], pa.string()),
                    "codes": pa.ListArray.from_arrays(ends, pa.array(codes, pa.int32())),
                    "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))})
                row += len(rows)

    return texts_of(docs).mapInArrow(align, "row long, doc_id long, n_a long, n_b long, n_groups long, "
                                     "groups string, codes array<int>, times array<int>")


def pair_counts(groups: DataFrame, n_pieces: int) -> DataFrame:
    """How many documents link each id pair: ``code``, ``n`` and ``best``.

    ``best`` says whether no other pair of the same first id has more.  A first id has
    at most as many pairs as there are pieces, so its window stays small.
    """
    counts = groups.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    first = Window.partitionBy(F.floor(F.col("code") / n_pieces))
    return counts.withColumn("best", F.col("n") == F.max("n").over(first))


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The pairs with the highest counts, at most ``most`` of them.

    Counts fall into bands, eight to a doubling; only the sizes of the bands are collected.
    """
    band = F.floor(F.log2("n") * 8)
    sizes, total, lowest = counts.groupBy(band.alias("band")).count().collect(), 0, None
    for size in sorted(sizes, reverse=True):
        total += size["count"]
        if total > most:
            break
        lowest = size["band"]
    return counts.where(band >= lowest if lowest is not None else F.lit(False))


def aligned(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how usual that is.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` (of the groups as
    text; empty without tokens), ``n_links`` (linked pairs of tokens), ``n_best`` (links
    whose id pair no other of its first id beats in documents), and ``count_sum`` (the
    documents of each link's id pair, added up).

    The counts of the million most frequent pairs are broadcast; those of the others, which
    no large share of the documents holds, are joined by shuffle.  Rows that repeat a
    doc_id count each.  An empty table gives an empty result.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    groups = staged(token_groups(docs, ranks, pieces).withColumn("groups_sha256", digest).drop("groups"), "groups")
    counts = staged(pair_counts(groups, len(sentencepiece.SentencePieceProcessor(model_proto=pieces))), "pair_counts")
    frequent = F.broadcast(_frequent(counts, FREQUENT))
    links = groups.select("row", F.inline(F.arrays_zip(F.col("codes").alias("code"), F.col("times").alias("times"))))
    rare = links.join(frequent, "code", "left_anti").join(counts, "code")
    sums = (links.join(frequent, "code").unionByName(rare).groupBy("row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return groups.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256")
