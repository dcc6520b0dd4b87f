"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it
kept.  Every stage's result is written as Parquet in the shared checkpoint folder and
read back, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.llm.decontamination import without_benchmark_text
from mrrkit.llm.exact_dedup import without_copies
from mrrkit.llm.language_id import with_known_language
from mrrkit.llm.queries import piece_model
from mrrkit.llm.simhash import one_per_group
from mrrkit.llm.subwords import encoded
from mrrkit.llm.tables import read_table, staged


def recognise_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised."""
    return with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return without_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that SimHash links, keep the one with the smallest id."""
    return one_per_group(docs, shingle=3, radius=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return without_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def encode_subwords(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn what is left into subword tokens."""
    return encoded(docs, piece_model(spark), dropout=0.1, seed=17)


STAGES = [
    ("language", recognise_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("subwords", encode_subwords),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
