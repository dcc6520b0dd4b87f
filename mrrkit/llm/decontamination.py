"""Benchmark decontamination: winnowed fingerprints find passages shared with test items."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import staged, texts_of

#: Words in a k-gram; windows of fewer words are k-grams of their own length.
GRAM = 5

#: Bytes that belong to words stay, A-Z in lower case; all others become spaces.
_WORDS = bytes(c if c >= 0x80 or chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz"
               else c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else 32 for c in range(256))


def word_hashes(text: bytes) -> np.ndarray:
    """XXH64 of each word; words are runs of digits, letters and non-ASCII characters."""
    words = text.translate(_WORDS).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, k: int, salt: int) -> np.ndarray:
    """A mixed 64-bit hash of every k consecutive words."""
    n = max(0, len(words) - k + 1)
    total = np.full(n, salt, np.uint64)
    for i in range(k):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
        total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def winnow(words: np.ndarray, span: int) -> np.ndarray:
    """For every span of so many words, the smallest hash among its k-grams.

    Equal spans have equal minima, so two texts that share a span share a fingerprint.
    """
    k = min(GRAM, span)
    lowest, covered = gram_hashes(words, k, 1), 1
    while covered < span - k + 1:
        step = min(covered, span - k + 1 - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return lowest


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _item_windows(window: int) -> Callable:
    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), batch.column("text").cast(pa.binary())):
                words = word_hashes(text.as_py())
                span = min(window, len(words))
                if span:
                    whole = gram_hashes(words, span, 2)
                    yield pa.record_batch({
                        "item_id": pa.array([item.as_py()] * len(whole), pa.string()),
                        "span": pa.array([span] * len(whole), pa.int32()),
                        "mark": _signed(winnow(words, span)), "whole": _signed(whole)})
    return windows


def _fingerprints(spans: list[int]) -> Callable:
    """The distinct winnowed hashes of each document, for each span length in use."""
    def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, spans_of, ids = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").cast(pa.binary())):
                words = word_hashes(text.as_py())
                for span in spans:
                    if len(words) >= span and doc_id is not None:
                        marks.append(np.unique(winnow(words, span)))
                        spans_of.append(span)
                        ids.append(doc_id)
            sizes = [len(m) for m in marks]
            yield pa.record_batch({
                "doc_id": pa.array(np.repeat(np.array(ids, np.int64), sizes)),
                "span": pa.array(np.repeat(np.array(spans_of, np.int32), sizes)),
                "mark": _signed(np.concatenate(marks) if marks else np.empty(0, np.uint64))})
    return fingerprints


def _extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count of each document, and the whole spans around its matched fingerprints."""
    for batch in batches:
        counts, found = [], []
        for text, hits in zip(batch.column("text").cast(pa.binary()), batch.column("hits").to_pylist()):
            words = word_hashes(text.as_py()) if hits else text.as_py().translate(_WORDS).split()
            counts.append(len(words))
            marks: dict[int, list[int]] = {}
            for hit in hits or ():
                marks.setdefault(hit["span"], []).append(hit["mark"])
            rows = []
            for span, matched in marks.items():
                at = np.flatnonzero(np.isin(winnow(words, span).view(np.int64), matched))
                whole = gram_hashes(words, span, 2).view(np.int64)[at]
                rows += [{"start": s, "span": span, "whole": w}
                         for s, w in zip(at.tolist(), whole.tolist())]
            found.append(rows)
        kind = pa.list_(pa.struct({"start": pa.int32(), "span": pa.int32(), "whole": pa.int64()}))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                               "spans": pa.array(found, kind)})


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13,
                      one_in: int = 20) -> DataFrame:
    """How much of every document occurs in benchmark items.

    A test window is ``window`` consecutive words of an item, or the whole item if it
    has fewer (but not none).  A document's word is hit when it lies inside any
    occurrence of a test window.  Returns ``doc_id``, ``n_words``, ``n_hit``,
    ``n_items`` (items with a window in the document), ``items_sha256`` (of their ids,
    sorted as text and joined by commas) and ``contaminated``: something is hit, and
    at least one in so many words.

    Method: winnowing keeps the smallest k-gram hash of every window.  Documents and
    items meet on these fingerprints; around each meeting the whole windows are then
    compared, by a second hash of all their words.  As equal windows have equal minima,
    every shared window is found.  The planner broadcasts the items' fingerprints when
    their written size is small, and shuffles both sides otherwise.

    Null texts have no words.  Items without an id are left out; repeated item rows
    count once.  Rows that repeat a doc_id must be copies of each other.  A row without
    doc_id can't be joined and reports its words with no hits.  Without documents the
    result is empty; without items nothing is hit.
    """
    benchmark = items.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    tests = staged(benchmark.mapInArrow(
        _item_windows(window), "item_id string, span int, mark long, whole long").distinct(), "windows")
    spans = sorted(r.span for r in tests.select("span").distinct().collect())  # 1 to window
    texts = texts_of(docs)
    marks = staged(tests.select("span", "mark").distinct(), "marks")
    hits = staged(
        texts.mapInArrow(_fingerprints(spans), "doc_id long, span int, mark long")
        .join(marks, ["span", "mark"], "left_semi")
        .groupBy("doc_id").agg(F.collect_set(F.struct("span", "mark")).alias("hits")), "hits")
    scanned = staged(texts.join(hits, "doc_id", "left").select("doc_id", "text", "hits").mapInArrow(
        _extend, "doc_id long, n_words long, spans array<struct<start:int,span:int,whole:long>>"), "spans")

    found = scanned.select("doc_id", F.inline("spans")).distinct()
    wholes = tests.select("span", "whole").distinct()
    before = Window.partitionBy("doc_id").orderBy("start", "span").rowsBetween(
        Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    fresh = end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = (found.join(wholes, ["span", "whole"], "left_semi")
               .select("doc_id", F.greatest(fresh, F.lit(0)).alias("fresh"))
               .groupBy("doc_id").agg(F.sum("fresh").alias("n_hit")))
    named = (found.select("doc_id", "span", "whole").distinct()
             .join(tests.select("item_id", "span", "whole").distinct(), ["span", "whole"])
             .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    n_hit = F.coalesce("n_hit", F.lit(0))
    none = F.array().cast("array<string>")
    return (scanned.select("doc_id", "n_words").join(covered.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size(F.coalesce("items", none)), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated")))


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 13,
                           one_in: int = 20) -> DataFrame:
    """The documents that aren't contaminated; all columns stay."""
    dropped = benchmark_overlap(docs, items, window, one_in).where("contaminated").select(
        F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
