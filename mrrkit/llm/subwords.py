"""Subword encoding with a public piece vocabulary, seeded merge-dropout and exact decoding."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import inf, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession

from mrrkit.llm.tables import texts_of

#: Characters of word parts that a Python worker remembers with their tokens.
REMEMBERED = 3_000_000
#: Word parts up to this length are merged many at a time, so many together.
SHORT, TOGETHER = 100, 4096
#: Bytes of text that are encoded at a time, unless one text is longer.
AT_ONCE = 1 << 20

#: A candidate's place in the agenda: the rank of its piece, then its row, in the lowest seven bits.
_ROW, _UNRANKED = 127, (1 << 24) - 1
_NEVER = _UNRANKED << 7


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slots(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class _Runs:
    """Runs of numbers in one array, found by their numbers."""

    def __init__(self):
        self.flat = np.empty(0, np.int32)
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat])


class _Numbers(dict):
    """Numbers for word parts in the order in which they are first looked up."""

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        return number


class PieceCoder:
    """Byte-pair merges over a sentencepiece model, with merges dropped by keyed hash.

    The agenda of a word part gives the best-scored merge first, then the leftmost.
    ``dropout`` is the chance that a candidate merge is skipped as it leaves the agenda.
    Whether it is depends on a hash, keyed by the seed, of the document, the place of the
    part in it, and the candidate's turn in that part.  The hash gives the number of turns
    up to the next skipped one.  Parts without a skipped merge have the same tokens
    everywhere, so these are remembered.  The others, and parts not seen before, are
    merged side by side: each step takes the next candidate of thousands of parts.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(pieces.get_piece_size())
        self._bytes = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in every if pieces.is_byte(i)}
        if len(self._bytes) < 256:
            raise ValueError("decoding is exact only with a vocabulary that has all 256 byte pieces")
        special = {i for i in every if pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)}
        names = {i: pieces.id_to_piece(i).replace("▁", " ") for i in every if i not in special}
        self._ids = {name: i for i, name in names.items()}
        self._spelled = {i: name.encode() for i, name in names.items()}
        self._spelled |= {i: bytes([b]) for b, i in self._bytes.items()}
        if any(" " in name.lstrip(" ") for name in names.values()):
            raise ValueError("the vocabulary has pieces that reach across words")
        if any(c not in self._ids for name in names.values() for c in name):
            raise ValueError("the vocabulary lacks characters that its pieces are made of")
        # No merge crosses the start of a run of spaces or a character that no piece has.
        apart = "".join(c for c in "\n\t\r" if c not in self._ids)
        self._split = re.compile(f" *[^ {apart}]+| +|[{apart}]" if apart else " *[^ ]+| +").findall
        self._seed, self._kept = seed, log1p(-dropout) if dropout < 1 else -inf
        self._costs = {name: -pieces.get_score(i) for i, name in names.items() if len(name) > 1}
        self._joined = {pair for name in self._costs for pair in pairwise(name)}

        self._none = len(every)  # a piece that nothing merges with
        self._ranks = np.full(self._none + 1, _UNRANKED, np.int32)
        made = [self._ids[name] for name in self._costs]
        self._ranks[made] = np.unique(list(self._costs.values()), return_inverse=True)[1]
        pairs = {self._ids[name[:cut]] * (self._none + 1) + self._ids[name[cut:]]: self._ids[name]
                 for name in self._costs for cut in range(1, len(name))
                 if name[:cut] in self._ids and name[cut:] in self._ids}
        self._pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self._merged = np.array([*(pairs[p] for p in sorted(pairs)), self._none], np.int32)
        characters = {ord(name): i for name, i in self._ids.items() if len(name) == 1}
        self._characters = np.full(0x110000, self._none, np.int32)
        self._characters[list(characters)] = list(characters.values())
        self._forget()

    def _forget(self) -> None:
        self._parts: dict[str, tuple[int, ...]] = {}
        self._numbers = _Numbers()
        self._spelling, self._tokens = _Runs(), _Runs()
        self._turns = np.empty(0, np.int64)

    def parts(self, chunk: str) -> list[str]:
        """The chunk, cut between characters that stand side by side in no piece: no merge joins them."""
        cuts = [i for i, pair in enumerate(pairwise(chunk), 1) if pair not in self._joined]
        return [chunk[a:b] for a, b in pairwise([0, *cuts, len(chunk)])] if cuts else [chunk]

    def merge(self, part: str, skips: Collection[int] = ()) -> list[int]:
        """Token ids of one part; merges whose turn is in ``skips`` aren't made.

        The agenda is a heap, so that the time stays near the length of the part.
        """
        n, turn, costs = len(part), 0, self._costs
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(costs[part[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if part[i:i + 2] in costs]
        heapify(agenda)
        while agenda:
            _, left, right, end = heappop(agenda)
            if ends[left] != right or ends[right] != end:
                continue  # one of the two has been merged since
            turn += 1
            if turn - 1 in skips:
                continue
            ends[left], ends[right] = end, 0
            if end < n:
                before[end] = left
                if (cost := costs.get(part[left:ends[end]])) is not None:
                    heappush(agenda, (cost, left, end, ends[end]))
            if before[left] >= 0 and (cost := costs.get(part[before[left]:end])) is not None:
                heappush(agenda, (cost, before[left], left, end))
        at, ids = 0, []
        while at < n:
            ids.append(self._ids[part[at:ends[at]]])
            at = ends[at]
        return ids

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two pieces make together, if any."""
        pair = left.astype(np.int64) * (self._none + 1) + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merged[at], self._none)

    def _merge_together(self, parts: np.ndarray, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of short parts, one after the other, and their number in each.

        Merges are skipped by the hash of ``places``, if given.  A column holds a part, a
        row a character; a piece stands in the row of its first character.
        """
        sizes = self._spelling.sizes[parts]
        n, rows = len(parts), int(sizes.max()) + 2
        pieces = np.full((rows, n), self._none, np.int32)
        inside = np.arange(rows - 2) < sizes[:, None]
        pieces[1:-1].T[inside] = self._spelling.flat[_slots(self._spelling.starts[parts], sizes)]
        made = np.full((rows, n), self._none, np.int32)
        made[:-1] = self._candidates(pieces[:-1], pieces[1:])
        agenda = (self._ranks[made] << 7) | np.arange(rows, dtype=np.int32)[:, None]
        after = np.arange(rows * n).reshape(rows, n) + n
        before = after - 2 * n
        flat_pieces, flat_made, flat_agenda = pieces.reshape(-1), made.reshape(-1), agenda.reshape(-1)
        flat_after, flat_before = after.reshape(-1), before.reshape(-1)
        turn = 0
        if places is not None:
            skips, drawn = self._gaps(places, 0), np.zeros(n, np.int64)
        while len(live := np.flatnonzero((best := agenda.min(axis=0)) < _NEVER)):
            row = best[live] & _ROW
            at = row * n + live
            if places is not None and (skipped := skips[live] == turn).any():
                flat_agenda[at[skipped]] = _NEVER
                these = live[skipped]
                drawn[these] += 1
                skips[these] += 1 + self._gaps(places[these], drawn[these])
                live, row, at = live[~skipped], row[~skipped], at[~skipped]
            turn += 1
            right, piece = flat_after[at], flat_made[at]
            next_, last = flat_after[right], flat_before[at]
            flat_pieces[at], flat_pieces[right], flat_agenda[right] = piece, self._none, _NEVER
            flat_after[at], flat_before[next_] = next_, at
            flat_made[at] = found = self._candidates(piece, flat_pieces[next_])
            flat_agenda[at] = (self._ranks[found] << 7) | row
            flat_made[last] = found = self._candidates(flat_pieces[last], piece)
            flat_agenda[last] = (self._ranks[found] << 7) | (last // n)
        left = pieces.T != self._none
        return pieces.T[left], left.sum(axis=1)

    def _merge_all(self, parts: np.ndarray, texts: Sequence[str], places: np.ndarray | None = None) -> _Runs:
        """Tokens of parts, given by their numbers and as text."""
        found, sizes = _Runs(), self._spelling.sizes[parts]
        order = np.argsort(sizes, kind="stable")
        n_short = int(np.searchsorted(sizes[order], SHORT, "right"))
        for start in range(0, n_short, TOGETHER):
            some = order[start:min(start + TOGETHER, n_short)]
            found.add(*self._merge_together(parts[some], None if places is None else places[some]))
        for i in order[n_short:].tolist():
            skips = () if places is None else self.skipped_turns(places[i], 3 * len(texts[i]))
            ids = self.merge(texts[i], skips)
            found.add(np.array(ids, np.int32), np.array([len(ids)]))
        back = np.argsort(order, kind="stable")
        found.starts, found.sizes = found.starts[back], found.sizes[back]
        return found

    def _learn(self, new: list[str]) -> None:
        """Remember parts with their tokens when no merge is skipped."""
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        first = len(self._spelling.sizes)
        points = np.frombuffer("".join(new).encode("utf-32-le"), np.uint32)
        self._spelling.add(self._characters[points], sizes)
        found = self._merge_all(np.arange(first, first + len(new)), new)
        # A character without a piece is a part of its own, spelled in bytes.
        for i in np.flatnonzero(found.sizes == 0).tolist():
            spelled = np.array([self._bytes[b] for b in new[i].encode()], np.int32)
            found.starts[i], found.sizes[i] = len(found.flat), len(spelled)
            found.flat = np.concatenate([found.flat, spelled])
        self._turns = np.concatenate([self._turns, np.maximum(sizes - found.sizes, 0)])
        self._tokens.add(found.flat[_slots(found.starts, found.sizes)], found.sizes)

    def _gaps(self, places: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """How many merges are made between the skipped merges n - 1 and n of a part."""
        drawn = _mixed(places + np.asarray(n).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        return (np.log((drawn.astype(np.float64) + 1) / 2**64) / self._kept).astype(np.int64)

    def skipped_turns(self, place: np.uint64, limit: int) -> set[int]:
        """The turns below ``limit`` at which merges are skipped, for the hash of a place."""
        turns = np.cumsum(self._gaps(np.full(limit, place), np.arange(limit)) + 1) - 1
        return set(turns[turns < limit].tolist())

    def places(self, keys: Iterable, sizes: np.ndarray) -> np.ndarray:
        """A hash for each part of each document, given the documents' keys and numbers of parts."""
        documents = np.array([xxhash.xxh64_intdigest(str(key), self._seed) for key in keys], np.uint64)
        within = _slots(np.ones(len(sizes), np.int64), sizes).astype(np.uint64)
        return _mixed(np.repeat(documents, sizes) + within * np.uint64(0x9E3779B97F4A7C15))

    def split(self, text: str) -> list[str]:
        """The parts of a text that are merged on their own."""
        known, parts = self._parts, []
        for chunk in self._split(" " + text) if text else ():
            if (found := known.get(chunk)) is None:
                known[chunk] = found = self.parts(chunk)
            parts += found
        return parts

    def encode_all(self, texts: Sequence[str], keys: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, one after the other, and their number in each text.

        A text's key (such as a document's id) varies what is dropped.
        """
        if len(self._spelling.flat) > REMEMBERED:
            self._forget()
        parts, ends, known = [], [0], len(self._numbers)
        for text in texts:
            parts += self.split(text)
            ends.append(len(parts))
        numbers = np.fromiter(map(self._numbers.__getitem__, parts), np.int64, len(parts))
        if len(self._numbers) > known:
            new, at = np.unique(numbers, return_index=True)
            self._learn([parts[i] for i in at[new >= known].tolist()])
        flat, starts, sizes = self._tokens.flat, self._tokens.starts[numbers], self._tokens.sizes[numbers]
        if self._kept and parts:
            places = self.places(keys, np.diff(ends))
            apart = np.flatnonzero(self._gaps(places, 0) < self._turns[numbers])
            if len(apart):
                found = self._merge_all(numbers[apart], [parts[i] for i in apart.tolist()], places[apart])
                starts[apart], sizes[apart] = len(flat) + found.starts, found.sizes
                flat = np.concatenate([flat, found.flat])
        return flat[_slots(starts, sizes)], np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends])

    def encode(self, text: str, key: int = 0) -> list[int]:
        """Token ids of one text."""
        return self.encode_all([text], [key])[0].tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The text in UTF-8, without the space that encoding puts before it."""
        return b"".join(map(self._spelled.__getitem__, ids))[1:]


@lru_cache(maxsize=2)
def _coder(model: bytes, dropout: float = 0.0, seed: int = 0) -> PieceCoder:
    """The coder of a Python worker, which outlives its tasks with what it remembers."""
    return PieceCoder(model, dropout, seed)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file, from any store that Spark can read."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first().content)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about AT_ONCE bytes of text, or one row."""
    group = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // AT_ONCE
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def encoded(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Tokens of every document: ``doc_id``, ``token_ids``, ``n_tokens``, ``lossless``.

    ``lossless`` says whether decoding the tokens gave the text back.  The same seed
    gives the same tokens again, on any cluster.  Null and empty texts have no tokens.
    Rows that repeat a doc_id and text get equal tokens; a null doc_id is a key like
    any other.  A very long text is encoded whole, by itself.  An empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, dropout, seed)
        for batch in batches:
            for rows in _slices(batch) if len(batch) else ():
                texts = rows.column("text").to_pylist()
                tokens, sizes = coder.encode_all(texts, rows.column("doc_id").to_pylist())
                ends = np.concatenate([[0], np.cumsum(sizes)])
                same = [coder.decode(tokens[a:b].tolist()) == text.encode()
                        for text, (a, b) in zip(texts, pairwise(ends.tolist()))]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32())),
                    "n_tokens": pa.array(sizes, pa.int64()), "lossless": pa.array(same, pa.bool_())})

    return texts_of(docs).mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, lossless boolean")


def decoded(tokens: DataFrame, model: bytes) -> DataFrame:
    """The texts (``doc_id``, ``text``) that ``token_ids`` stand for; null ids give a null text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids).decode()
                     for ids in batch.column("token_ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")
