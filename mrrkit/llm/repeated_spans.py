"""Removal of long byte strings that occur earlier in the corpus, by a sparse suffix array."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import staged, texts_of

#: Bytes of the string that marks where a suffix begins, and of a piece of text worked on at once.
GRAM, PIECE = 32, 1 << 16
#: Suffixes that a bucket is meant to hold, and rows sampled to place the splitters.
BUCKET, SAMPLED = 500_000, 2_000
#: Below so many keys a library sort takes over from the quicksort.
SMALL = 4096

_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(PIECE + 1, _STEP, np.uint64))
_INVERSE = np.cumprod(np.full(PIECE + 1, pow(_STEP, -1, 1 << 64), np.uint64))
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Hashes:
    """64-bit hashes of any substrings of a piece of text, from one running sum."""

    def __init__(self, piece: np.ndarray):
        self._sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * _POWERS[:len(piece)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * _INVERSE[starts])

    def every(self, length: int) -> np.ndarray:
        n = len(self._sums) - length
        return _mixed((self._sums[length:] - self._sums[:n]) * _INVERSE[:n])


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces that overlap so far that each string of ``length`` bytes lies whole in just one."""
    values = np.frombuffer(text, np.uint8)
    for at in range(0, len(values) - length + 1, PIECE - length + 1):
        yield at, values[at:at + PIECE]


def anchored_suffixes(doc_id: int, text: bytes, length: int) -> np.ndarray:
    """Suffixes of a text at which all its strings of ``length`` bytes can be compared.

    The smallest hash among the short grams of a string is its anchor.  Equal strings
    have equal anchors, so only strings of one anchor need to meet.  Neighbouring
    strings mostly share theirs: a run of them is one suffix.  Rows of the result:
    leading token (the anchor's hash), hash of all bytes of the run, doc_id, and start
    and number of strings packed into one number.
    """
    found = [np.empty((4, 0), np.int64)]
    gram = min(GRAM, length)
    for at, piece in _pieces(text, length):
        hashes = _Hashes(piece)
        lowest = hashes.every(gram)
        lowest = (lowest & ~np.uint64(PIECE - 1)) | np.arange(len(lowest), dtype=np.uint64)
        covered, wanted = 1, length - gram + 1
        while covered < wanted:
            step = min(covered, wanted - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        count = np.diff(np.append(first, len(lowest)))
        whole = hashes.of(first, first + count - 1 + length) + count.astype(np.uint64)
        found.append(np.stack((
            (lowest[first] >> np.uint64(16)).view(np.int64), whole.view(np.int64),
            np.full(len(first), doc_id), (first + at) * length + count - 1)))
    return np.concatenate(found, axis=1)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Order that sorts the columns of ``keys`` by their first row, ties by the next, and so on.

    Each step splits a range into keys below, at and above a pivot; only those at it
    move on to the next row.
    """
    order = np.arange(keys.shape[1])
    ranges = [(0, len(order), 0)]
    while ranges:
        low, high, depth = ranges.pop()
        part = order[low:high]
        if len(part) <= SMALL:
            order[low:high] = part[np.lexsort(keys[depth:, part][::-1])]
            continue
        values = keys[depth, part]
        pivot = np.sort(values[::len(values) // 31])[15]
        below, above = values < pivot, values > pivot
        order[low:high] = np.concatenate((part[below], part[~(below | above)], part[above]))
        low_end, high_end = low + int(below.sum()), high - int(above.sum())
        ranges += [(low, low_end, depth), (high_end, high, depth)]
        if depth + 1 < len(keys):
            ranges.append((low_end, high_end, depth + 1))
    return order


def bucket_of(splitters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Number of splitters at or below each key; both compare column by column like the sort."""
    low = np.searchsorted(splitters[0], keys[0], "left")
    high = np.searchsorted(splitters[0], keys[0], "right")
    if len(splitters) == 1:
        return high
    tied = np.flatnonzero(high > low)
    begins, ends = low[tied], high[tied]
    for begin in np.unique(begins):
        here = begins == begin
        equal = splitters[1:, begin:ends[here][0]]
        low[tied[here]] += bucket_of(equal, keys[1:, tied[here]])
    return low


def _range_partitioned(source: DataFrame, suffixes: Callable, n_rows: int, n_suffixes: int) -> DataFrame:
    """Deal the suffixes that ``suffixes`` finds in each row out into sorted ranges.

    Splitters from a sample of the rows bound the ranges.  They compare whole keys,
    places too, so that many equal suffixes spread over several buckets.  A bucket
    receives packed columns instead of a row for each suffix.
    """
    spark = source.sparkSession
    buckets = max(n_suffixes // BUCKET + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def thinned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in suffixes(batch):
                few = keys[:, ::keys.shape[1] // 64 + 1]
                yield pa.record_batch({"data": pa.array([few.tobytes()])})

    share = min(1.0, SAMPLED / max(1, n_rows))
    sample = source.sample(share, seed=1).mapInArrow(thinned, "data binary").collect()
    known = np.concatenate([np.empty((4, 0), np.int64)] + [
        np.frombuffer(row.data, np.int64).reshape(4, -1) for row in sample], axis=1)
    known = known[:, np.lexsort(known[::-1])]
    cuts = np.linspace(0, known.shape[1], buckets + 1).astype(int)[1:-1]
    splitters = known[:, cuts] if known.size else known

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.concatenate(parts, axis=1)
            bucket = bucket_of(splitters, keys)
            order = np.argsort(bucket, kind="stable")
            keys, (there, begins) = keys[:, order], np.unique(bucket[order], return_index=True)
            ends = np.append(begins[1:], len(order))
            return pa.record_batch({
                "bucket": pa.array(there.astype(np.int32)),
                "data": pa.array([keys[:, i:j].tobytes() for i, j in zip(begins, ends)], pa.binary())})

        parts, held = [], 0
        for batch in batches:
            for keys in suffixes(batch):
                parts.append(keys)
                held += keys.shape[1]
                if held > BUCKET:
                    yield packed(parts)
                    parts, held = [], 0
        if held:
            yield packed(parts)

    return source.mapInArrow(dealt, "bucket int, data binary").repartitionById(buckets, "bucket")


def _sorted_bucket(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All keys of a bucket in order; which begin a new string, and which repeat an earlier one."""
    parts = [np.frombuffer(data.as_py(), np.int64).reshape(4, -1)
             for batch in batches for data in batch.column("data")]
    keys = np.concatenate([np.empty((4, 0), np.int64), *parts], axis=1)
    keys = keys[:, multikey_quicksort(keys)]
    fresh = np.ones(keys.shape[1], bool)
    fresh[1:] = (keys[:2, 1:] != keys[:2, :-1]).any(axis=0)
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
    return keys, fresh, (keys[2:] != keys[2:, first]).any(axis=0)


def _ends(fresh: np.ndarray) -> np.ndarray:
    """Firsts of the first and the last string of a bucket, which may go on in the next ones."""
    return np.flatnonzero(fresh)[[0, -1]] if len(fresh) else np.empty(0, int)


def _compare_runs(length: int) -> Callable:
    """Runs that are whole repeats, and those to compare string by string.

    The latter share their leading token with other runs, or lie at a bucket's ends.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fresh, repeated = _sorted_bucket(batches)
        token = np.cumsum(np.append(True, keys[0, 1:] != keys[0, :-1])[:len(fresh)]) - 1
        unsure = fresh & (np.bincount(token, fresh)[token] > 1)
        unsure[_ends(fresh)] = True
        told = np.flatnonzero(repeated | unsure)
        yield pa.record_batch({
            "doc_id": pa.array(keys[2, told]), "start": pa.array(keys[3, told] // length),
            "n": pa.array(keys[3, told] % length + 1), "token": pa.array(keys[0, told]),
            "repeated": pa.array(repeated[told])})
    return compare


def _compare_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings, and the strings at a bucket's ends with their keys."""
    keys, fresh, repeated = _sorted_bucket(batches)
    doc_ids, starts = keys[2:, repeated][:, np.lexsort(keys[:1:-1, repeated])]
    begins = np.ones(len(starts), bool)
    begins[1:] = (np.diff(starts) > 1) | (np.diff(doc_ids) != 0)
    at = np.flatnonzero(begins)
    last = np.append(at[1:], len(starts)) - 1
    n = starts[last] - starts[at] + 1 if len(at) else at
    ends = np.unique(_ends(fresh))
    none = [None] * len(at)
    yield pa.record_batch({
        "doc_id": pa.array(np.append(doc_ids[at], keys[2, ends])),
        "start": pa.array(np.append(starts[at], keys[3, ends])),
        "n": pa.array(np.append(n, np.ones(len(ends), np.int64))),
        "token": pa.array(none + keys[0, ends].tolist(), pa.int64()),
        "string": pa.array(none + keys[1, ends].tolist(), pa.int64())})


def _text_suffixes(length: int) -> Callable:
    def suffixes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            yield anchored_suffixes(doc_id, text.as_py(), length)
    return suffixes


def _run_strings(length: int) -> Callable:
    """Each string of the runs that are still unsure, below the run's leading token."""
    def strings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        columns = [batch.column(c) for c in ("doc_id", "start", "token", "content")]
        for doc_id, start, token, content in zip(*columns):
            every = _Hashes(np.frombuffer(content.as_py(), np.uint8)).every(length)
            n = len(every)
            yield np.stack((np.full(n, token.as_py()), every.view(np.int64),
                            np.full(n, doc_id.as_py()), start.as_py() + np.arange(n)))
    return strings


def _contents(length: int) -> Callable:
    """The bytes of each unsure run, cut from its document."""
    def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                runs = rows.column("runs").flatten()
                owner = np.repeat(np.arange(len(rows)), rows.column("runs").value_lengths())
                starts, counts = (runs.field(c).to_numpy() for c in ("start", "n"))
                texts = [text.as_py() for text in rows.column("text").cast(pa.binary())]
                cut = [texts[i][start:start + n - 1 + length] for i, start, n in
                       zip(owner.tolist(), starts.tolist(), counts.tolist())]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(owner)), "start": runs.field("start"),
                    "token": runs.field("token"), "content": pa.array(cut, pa.binary())})
    return contents


def _without(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 500):
            rows = batch.slice(part, 500)
            kept, sizes, removed, spans = [], [], [], []
            for text, runs in zip(rows.column("text").cast(pa.binary()), rows.column("runs")):
                text = text.as_py()
                n_removed = n_spans = 0
                if runs.is_valid:
                    starts, counts = (runs.values.field(c).to_numpy() for c in ("start", "n"))
                    depth = np.bincount(starts, minlength=len(text) + 1)
                    depth -= np.bincount(starts + counts - 1 + length, minlength=len(text) + 1)
                    gone = np.cumsum(depth[:-1]) > 0
                    n_removed, n_spans = int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                kept.append(text)
                sizes.append(len(text) + n_removed)
                removed.append(n_removed)
                spans.append(n_spans)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary())})


def _by_document(runs: DataFrame, *columns: str) -> DataFrame:
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs"))


def repeated_runs(texts: DataFrame, length: int = 100) -> DataFrame:
    """Where strings of ``length`` bytes start that also start earlier: ``doc_id``, ``start``, ``n``.

    ``n`` strings in a row are meant, from ``start`` on.  Earlier is a smaller doc_id,
    or a smaller start in the same document.

    Sampled splitters range-partition the suffixes by their leading tokens.  Each bucket
    is sorted by multikey quicksort, and neighbours are compared.  Runs that agree only
    in part are dealt out again, string by string, and what lies at a bucket's ends is
    compared across the boundaries.
    """
    n_rows, n_bytes = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    compared = staged(
        _range_partitioned(texts, _text_suffixes(length), n_rows, 2 * n_bytes // max(2, length - GRAM))
        .mapInArrow(_compare_runs(length), "doc_id long, start long, n long, token long, repeated boolean"),
        "runs")
    unsure = compared.where("not repeated")
    contents = staged(texts.join(_by_document(unsure, "start", "n", "token"), "doc_id").mapInArrow(
        _contents(length), "doc_id long, start long, token long, content binary"), "contents")
    n_runs, n_strings = unsure.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    strings = staged(
        _range_partitioned(contents, _run_strings(length), n_runs, n_strings).mapInArrow(
            _compare_strings, "doc_id long, start long, n long, token long, string long"), "strings")
    place = F.struct("doc_id", "start")
    across = strings.where("token is not null").withColumn(
        "first", F.min(place).over(Window.partitionBy("token", "string"))).where(place > F.col("first"))
    return (compared.where("repeated").select("doc_id", "start", "n")
            .union(strings.where("token is null").select("doc_id", "start", "n"))
            .union(across.select("doc_id", "start", "n")))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every text without the bytes that a string starting earlier covers.

    A byte goes when it lies in a string of ``length`` bytes that also starts in a
    document with a smaller doc_id, or earlier in the same one.  Strings may overlap,
    lie within one document, and are judged on the texts as given.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken stretches removed) and ``kept``:
    the bytes left, which may begin or end within a character.

    Null texts count as empty.  Rows that repeat a doc_id must be copies of each other
    and count as one document.  Rows without a doc_id have no place in the order and
    stay whole.  An empty table gives an empty result.
    """
    texts = texts_of(docs)
    runs = _by_document(repeated_runs(texts.where("doc_id is not null"), length), "start", "n")
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        partial(_without, length=length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
