"""Grouping the spelling variants of words, over the whole vocabulary of a corpus.

Two words are near if one inserted, deleted or replaced letter makes them equal.  Then the
squared distance of their letter counts is at most two.  Matrix products of letter counts
find the pairs within that distance, block by block, and the letters decide.

One edit leaves the first or the second half of a word as it was, so only words that share
a half are put in a block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.tables import staged, texts_of

#: Runs of Latin letters, once A-Z are in lower case.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Distinct words counted in a task before they are passed on.
COUNTED = 200_000
#: Words in a block of the matrix products, and rows held at a time.
BLOCK, ROWS = 512, 50_000
#: Words under one key beyond which they are split up.
CROWD = 10_000
#: More letters than any word has.
NEVER = (1 << 31) - 1


def word_counts(docs: DataFrame, slip: int = 0) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts.

    With ``slip``, one in so many pairs of document and word loses a letter, chosen by
    checksum: a test set of misspellings whose right forms are known.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                words = Counter(LETTERS.findall(text.as_py().lower().decode()))  # bytes: A-Z only
                if not slip:
                    total.update(words)
                    continue
                begun = crc32(f"{doc_id.as_py()}:".encode())
                for word, n in words.items():
                    drawn = crc32(word.encode(), begun)
                    if drawn % slip == 0:
                        at = drawn % len(word)
                        word = word[:at] + word[at + 1:]
                    total[word] += n
                if len(total) >= COUNTED:
                    yield table(total)
                    total.clear()
        yield table(total)

    def table(total: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})

    return (texts_of(docs).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _keyed(words: DataFrame) -> DataFrame:
    """Each word under the keys where it meets near ones.

    Words of a size meet each other and those one letter longer.  Either the first half
    of the shorter word is equal, or the rest; that part is in the key.  Where it is the
    rest, words whose first letters are equal up to ``met`` have met under the other key.
    """
    sizes = F.array(F.length("word"), F.length("word") - 1)
    rows = words.select("word", "n", F.explode(sizes).alias("size")).withColumn("half", F.floor(F.col("size") / 2).cast("int"))
    parts = F.array(F.struct(F.lit(NEVER).alias("met"), F.expr("left(word, half)").alias("part")),
                    F.struct(F.col("half").alias("met"), F.expr("right(word, size - half)").alias("part")))
    return rows.select("word", "n", "size", F.inline(parts)).withColumn("key", F.concat_ws(" ", "size", "met", "part"))


def _cells(keyed: DataFrame) -> DataFrame:
    """Split what is under a crowded key into tiles, and let every two tiles meet in a cell."""
    crowded = keyed.groupBy("key").count().where(F.col("count") > CROWD).select(
        "key", F.ceil(F.col("count") / CROWD).cast("int").alias("tiles"))
    tiled = (keyed.join(crowded, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.hash("word"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    return tiled.select("word", "n", "size", "met", "tile", F.concat_ws(
        " ", "key", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"),
        (F.col("tile") == F.col("other")).alias("same"))


def _equal_letters(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters on end are equal, from the places ``a`` and ``b`` on."""
    equal, live, n = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 0
    while len(live):
        live = live[letters[a[live] + step * n] == letters[b[live] + step * n]]
        equal[live] = n = n + 1
        live = live[most[live] > n]
    return equal


def _near_words(rows: pa.Table, cells: np.ndarray, block: int) -> pa.RecordBatch:
    """For the words of whole cells: how many are near, and the most frequent of them."""
    words, n, size, met, tile = (rows.column(c).to_pylist() if c == "word" else rows.column(c).to_numpy()
                                 for c in ("word", "n", "size", "met", "tile"))
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    first, last = np.cumsum(lengths) - lengths, np.cumsum(lengths) - 1
    # Letters that share a column can only bring words closer, so no near pair is lost.
    counts = np.bincount(np.repeat(np.arange(len(words)) * 32, lengths) + letters % 32, minlength=32 * len(words))
    counts = counts.reshape(-1, 32).astype(np.float32)
    squares = (counts ** 2).sum(axis=1)
    home, same = lengths == size, rows.column("same").to_numpy()

    by_word = np.array(sorted(range(len(words)), key=words.__getitem__))
    rank = np.empty_like(by_word)
    rank[by_word] = np.arange(len(words))
    score = n * len(words) + len(words) - 1 - rank  # the largest n, then the smallest word
    near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for start in range(0, len(words), block):
        a_rows = slice(start, start + block)
        for other in range(start, len(words), block):
            if other > start and cells[other] != cells[min(start + block, len(words)) - 1]:
                break
            b_rows = slice(other, other + block)
            distance = squares[a_rows, None] + squares[b_rows] - 2 * (counts[a_rows] @ counts[b_rows].T)
            a, b = np.nonzero((distance <= 2) & (cells[a_rows, None] == cells[b_rows]))
            a, b = a + start, b + other
            meet = (a < b) & (home[a] | home[b]) & (same[a] & same[b] | (tile[a] != tile[b]))
            a, b = a[meet], b[meet]
            shorter, longer = np.minimum(lengths[a], lengths[b]), np.maximum(lengths[a], lengths[b])
            ahead = _equal_letters(letters, first[a], first[b], shorter, 1)
            behind = _equal_letters(letters, last[a], last[b], shorter, -1)
            one_edit = (ahead + behind >= longer - 1) & (ahead < met[a])
            a, b = a[one_edit], b[one_edit]
            near += np.bincount(np.concatenate((a, b)), minlength=len(words))
            np.maximum.at(best, a, score[b])
            np.maximum.at(best, b, score[a])
    found = np.flatnonzero(near)
    chosen = by_word[len(words) - 1 - best[found] % len(words)]
    return pa.record_batch({"word": pa.array([words[i] for i in found], pa.string()), "n_near": pa.array(near[found]),
                            "form": pa.array([words[i] for i in chosen], pa.string()), "form_n": pa.array(n[chosen])})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (near words), ``form`` (the most frequent of them) and ``form_n``.

    ``words`` has one row a word, with its count ``n``.  Of equally frequent near words the
    first in code-point order is taken.  Words without near ones are left out.
    """
    at_a_time, block = ROWS, BLOCK

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if sum(map(len, held)) < at_a_time:
                    continue
            if held:
                rows = pa.Table.from_batches(held).combine_chunks()
                cell = rows.column("cell")
                cells = np.append(0, np.cumsum(pc.not_equal(cell[1:], cell[:-1]).to_numpy()))
                whole = len(rows) if batch is None else int(np.searchsorted(cells, cells[-1]))
                held = rows[whole:].to_batches()
                if whole:
                    yield _near_words(rows[:whole], cells[:whole], block)

    cells = _cells(_keyed(words))
    partial = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        compare, "word string, n_near long, form string, form_n long")
    first = F.min(F.struct((-F.col("form_n")).alias("rarity"), "form"))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rarity")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the forms (``word``, ``form``) lead in the end.

    Each turn doubles the steps that a row looks ahead.  A form is twice as frequent as
    its word, so there are no circles, and few turns.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(docs: DataFrame, slip: int = 0, letters: int = 5, times: int = 3) -> DataFrame:
    """The words of all texts, each with the more usual spelling that it may stand for.

    Words have at least ``letters`` letters and occur ``times`` times or more.  Returns
    ``word``; ``form``, the most frequent near word, if it is at least twice as frequent;
    ``root``, where following the forms ends (the word itself if it has none); ``n``;
    ``n_near``, the number of near words; and ``form_n``.  See :func:`word_counts` for
    ``slip``.  Null and empty texts have no words, rows that repeat a doc_id count each,
    and an empty table gives an empty result.
    """
    words = staged(word_counts(docs, slip).where((F.length("word") >= letters) & (F.col("n") >= times)), "words")
    near = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= 2 * F.col("n")
    found = staged(near.select("word", F.when(usual, F.col("form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")), "near")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
