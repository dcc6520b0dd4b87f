"""Jobs over a data folder: each applies one text operator to its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.alignment import aligned
from mrrkit.llm.decontamination import benchmark_overlap
from mrrkit.llm.exact_dedup import exact_groups
from mrrkit.llm.language_id import identified
from mrrkit.llm.licenses import licenses
from mrrkit.llm.packing import packed
from mrrkit.llm.repeated_spans import without_repeats
from mrrkit.llm.simhash import near_duplicates
from mrrkit.llm.spelling import spelling_variants
from mrrkit.llm.subwords import encoded, read_model
from mrrkit.llm.surrogates import with_surrogates
from mrrkit.llm.tables import read_table
from mrrkit.llm.toxicity import toxicity

#: Vocabulary files in the folder that TOKENIZER_DIR names.
PIECES = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def piece_model(spark: SparkSession) -> bytes:
    return read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/{PIECES}")


def byte_ranks(spark: SparkSession) -> bytes:
    return read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/{BYTE_RANKS}")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 13 words or more that the documents share with benchmark items."""
    return benchmark_overlap(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "benchmark"))


def subword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword tokens of the documents, one merge in ten dropped."""
    return encoded(read_table(spark, data_dir, "documents"), piece_model(spark), dropout=0.1, seed=17)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of each document, and the mixture it was taken from."""
    return identified(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among the documents; of each group the largest doc_id stays."""
    return exact_groups(read_table(spark, data_dir, "documents"), keep="largest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the documents, by 3-word shingles and at most 3 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return without_repeats(read_table(spark, data_dir, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with surrogates for personal data.

    SURROGATE_KEY in the environment is the key; without it each run has a new one.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    return with_surrogates(read_table(spark, data_dir, "documents"), key)


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that the documents state."""
    return licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the documents, learned from the labels table."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as sequences of 2,048 tokens, similar ones side by side."""
    return packed(read_table(spark, data_dir, "documents"), byte_ranks(spark), length=2048).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of the documents correspond to their piece tokens."""
    return aligned(read_table(spark, data_dir, "documents"), byte_ranks(spark), piece_model(spark))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of the documents, one in 97 of them misspelt on purpose."""
    return spelling_variants(read_table(spark, data_dir, "documents"), slip=97)
