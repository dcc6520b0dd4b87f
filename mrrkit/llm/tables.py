"""What the text operators share: reading their inputs and staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.session import run_folder

#: Whether Spark removes shuffle files when the execution that needed them ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under the names ``doc_id`` and ``text``.

    Null texts become empty ones.  All other columns are left out, so that none
    can clash with a column that an operator adds.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: later stages, and retries after a lost executor, read
    files that all executors share instead of computing ``df`` again.  What was shuffled
    for the table is of no use once it is written, and is removed at once.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
