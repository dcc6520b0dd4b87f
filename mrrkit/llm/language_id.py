"""Language identification: each document as a mixture of languages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins that hashed byte trigrams fall into.
BINS = 1 << 15
ROUNDS = 12
UNKNOWN = "und"


def trigram_counts(text: str) -> np.ndarray:
    """How often each bin occurs among the byte trigrams of the text in lower case."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(17), minlength=BINS)


def _counts_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a whole partition, so that few rows go to the shuffle."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            total[lang] = total.get(lang, 0) + trigram_counts(text.as_py())
    for lang, counts in total.items():
        bins = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(bins), pa.string()),
                               "bin": pa.array(bins.astype(np.int32)),
                               "n": pa.array(counts[bins].astype(np.int64))})


@dataclass
class LanguageModel:
    """Trigram probabilities (a row for each language) and the price of a further language."""

    languages: list[str]
    chances: np.ndarray
    price: float = 3.0

    def _mixture(self, seen: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the given languages that make the trigrams likeliest, and the log-likelihood."""
        shares = np.full(len(seen), 1 / len(seen))
        for _ in range(ROUNDS):
            shares *= (seen / (shares @ seen)) @ counts / counts.sum()
        return shares, float(np.log(shares @ seen) @ counts)

    def languages_of(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """Main language, its share, and the shares of the languages found.

        Languages enter in the order of their share, as long as the log-likelihood
        gains more than a further language costs: ``price`` times half the logarithm of
        the number of trigrams (each byte lies in three of them).
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, {}
        counts = trigram_counts(text)
        bins = np.flatnonzero(counts)
        counts, seen = counts[bins].astype(float), self.chances[:, bins]
        alone = np.log(seen) @ counts
        best = int(alone.argmax())
        shares, most = self._mixture(seen, counts)
        cost = self.price * np.log(counts.sum()) / 2
        chosen, found, reached = [best], np.ones(1), float(alone[best])
        for extra in [i for i in np.argsort(-shares, kind="stable") if i != best]:
            if most - reached <= cost:  # no further set of languages can pay
                break
            parts, value = self._mixture(seen[[*chosen, extra]], counts)
            if value - reached <= cost:
                break
            chosen, found, reached = [*chosen, int(extra)], parts, value
        main = int(np.argmax(found))
        named = {self.languages[i]: float(s) for i, s in zip(chosen, found)}
        return self.languages[chosen[main]], float(min(1, shares[chosen[main]])), named


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn trigram probabilities from all rows of ``text`` and non-null ``lang``.

    The counts are summed in Spark; the driver gets a number for each language and bin.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(_counts_by_language, "lang string, bin int, n long").groupBy(
        "lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BINS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["bin"]] += counts["n"]
    return LanguageModel(languages, table / table.sum(axis=1, keepdims=True))


def language_column(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct for each text: ``lang``, ``share`` and ``mixture`` (share by language).

    A null text, or one without a letter, has the language ``und``, share 0 and no
    mixture; so has every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, share double, mixture map<string,double>")
    def languages(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.languages_of(text) for text in texts]
        return pd.DataFrame(rows, columns=["lang", "share", "mixture"])

    return languages(F.col(text_col))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by checksum of the id, kept for judging a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identified(docs: DataFrame) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``mixture``.

    The model learns from the labelled documents that aren't held out.  Rows without a
    doc_id are never held out.  An empty table gives an empty result.
    """
    model = train_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"),
                        language_column(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.share").alias("score"), F.col("found.mixture").alias("mixture"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents in which a language is recognised; all columns stay."""
    model = train_language_model(docs.where(~held_out()))
    return docs.where(language_column(docs, model)["lang"] != UNKNOWN)
