"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.language_id import held_out
from mrrkit.llm.tables import staged, texts_of

#: Labelled documents that a model learns from at most.
TRAINING_ROWS = 20_000
#: Lengths of the word beginnings that the lexicon holds; it has shorter words whole.
BEGINNINGS = (4, 5, 6, 8)
#: Words whose place in the lexicon a task remembers.
REMEMBERED = 200_000
#: Words apart that an insult and a second-person word may be.
NEAR = 6

#: Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur
    du dich dir dein deine deiner deinen ihr euch euer eure
    tu te toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros vuestro
""".split())

_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[@$!|*.\-_013457]++[^\W\d_]++)+")
#: Signs that stand in for letters; others that cut a word apart are dropped.
_UNDISGUISE = str.maketrans("@$!|013457", "asiloleast", "*.-_")


class _Marks(dict):
    """2 for words that begin like surely toxic ones, 1 for mildly toxic ones, else 0; worked out once."""

    def __init__(self, strong: set[str], mild: set[str]):
        super().__init__()
        self._levels = ((2, strong), (1, mild))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        begins = {word[:size] for size in BEGINNINGS}
        self[word] = mark = next((n for n, known in self._levels if not known.isdisjoint(begins)), 0)
        return mark


def _features(text: str, marks: _Marks) -> list[float]:
    """Dense features: lexicon densities, nearness to "you", capitals, punctuation, disguises, length."""
    low = text.lower()
    words = _WORD.findall(low)
    n = len(words) or 1
    found = [marks[w] for w in words]
    hits = [i for i, mark in enumerate(found) if mark == 2] if 2 in found else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    unusual = " ".join(w for w in low.split() if not w.isalpha())
    disguised = [w.translate(_UNDISGUISE) for w in _DISGUISED.findall(unusual)]
    hidden = sum(marks[w] == 2 for w in disguised)
    capitals = sum(map(str.isupper, text.split()))
    return [100 * len(hits) / n, log1p(len(hits)), 100 * found.count(1) / n, near / (len(hits) or 1),
            capitals / n, 100 * (text.count("!") + text.count("?")) / n, 100 * len(disguised) / n,
            float(hidden), log1p(len(words))]


def _with_features(texts: DataFrame, lexicon: tuple[set[str], set[str]], *others: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _Marks(*shared.value)
        for batch in batches:
            rows = [_features(text, marks) for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **{c: batch.column(c) for c in others},
                                   "dense": pa.array(rows, pa.list_(pa.float64()))})

    schema = "".join(f"{c} int, " for c in others)
    return texts.select("doc_id", "text", *others).mapInArrow(
        compute, f"doc_id long, {schema}dense array<double>").withColumn("features", array_to_vector("dense"))


def learned_lexicon(labelled: DataFrame) -> tuple[set[str], set[str]]:
    """Word beginnings that mark toxic texts: surely (nine in ten), and mildly (four times the usual share).

    They are counted once a document.  In so far as the texts are in many languages, so
    is the lexicon.  It has every beginning that meets the shares, and is as small as
    the labelled texts it comes from.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    begins = F.array_distinct(F.flatten(F.array(*[
        F.transform(F.filter(words, lambda w: F.length(w) >= size), lambda w: F.left(w, F.lit(size)))
        for size in BEGINNINGS], F.filter(words, lambda w: F.length(w).between(1, min(BEGINNINGS) - 1)))))
    usual = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    share = F.col("n_toxic") / F.col("n")
    found = (labelled.select("toxic", F.explode(begins).alias("begin"))
             .groupBy("begin").agg(F.sum("toxic").alias("n_toxic"), F.count("*").alias("n"))
             .where((F.col("n_toxic") >= 4) & (share >= min(0.9, 4 * usual)))
             .select("begin", share.alias("share")).collect())
    return ({r.begin for r in found if r.share >= 0.9}, {r.begin for r in found if r.share < 0.9})


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted``.

    The trees learn from at most TRAINING_ROWS labelled documents outside the held-out
    quarter, picked by a hash of the id.  A third of those is left out of the trees and
    fits the calibration, so that a score is the share of toxic texts among its like.
    ``predicted`` is 1 from ``threshold`` on.

    Null texts count as empty, and empty texts are scored too.  Labels without id or
    value are passed over; of several labels for an id the highest counts.  With no
    labelled documents, or all of one label, every score is that label's share (0 if
    there is none).  An empty table gives an empty result.
    """
    texts = texts_of(docs)
    chosen = (labels.where(~held_out()).where("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(TRAINING_ROWS))
    labelled = staged(texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
                      .select("doc_id", "text", "toxic"), "labelled")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0
    kinds = {tuple(r) for r in labelled.select("toxic", calibrates).distinct().collect()}
    result = ["doc_id", held_out().alias("held_out"), "score",
              (F.col("score") >= threshold).cast("int").alias("predicted")]
    if len(kinds) < 4:
        usual = labelled.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        return texts.withColumn("score", F.lit(float(usual))).select(*result)

    lexicon = learned_lexicon(labelled.where(~calibrates))
    known = staged(_with_features(labelled, lexicon, "toxic").drop("features"), "features").withColumn(
        "features", array_to_vector("dense"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=4, stepSize=0.2, seed=7).fit(
        known.where(~calibrates).coalesce(4))
    chance = vector_to_array("probability")[1]
    curve = IsotonicRegression(labelCol="toxic", featuresCol="chance", predictionCol="calibrated").fit(
        trees.transform(known.where(calibrates)).withColumn("chance", chance))
    scored = curve.transform(trees.transform(_with_features(texts, lexicon)).withColumn("chance", chance))
    return scored.withColumn("score", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0))).select(*result)
