"""Writing results: atomic table snapshots, partitioned tables and CSV exports.

A snapshot table is a folder of numbered versions (``version=1``, ``version=2``,
...).  A version is written to a hidden staging folder first and then renamed
into place, which is a single atomic step on HDFS-like file systems, so a
reader never sees a half-written table; readers take the highest version.
Nothing is deleted: a job stopped part-way leaves only an unused staging
folder, and running it again publishes a complete new version.
"""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mrrkit.sources.tables import rename_columns

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the published versions below a path, in order."""
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version_path(spark: SparkSession, table_path: str) -> str:
    published = versions(spark, table_path)
    if not published:
        raise FileNotFoundError(f"no published version under {table_path}")
    return f"{table_path.rstrip('/')}/version={published[-1]}"


def publish(spark: SparkSession, staging: str, root: str, version: int) -> bool:
    """Rename a staged table to a version, unless another writer has or is taking it.

    Only one writer can create a version's claim file.  It looks for the version again
    once it holds the claim, and drops the claim when it is done.
    """
    fs, src = _fs(spark, staging)
    _, claim = _fs(spark, f"{root}/_claim-{version}")
    _, target = _fs(spark, f"{root}/version={version}")
    if fs.exists(target):
        return False
    try:
        fs.create(claim, False).close()
    except Py4JJavaError:
        if fs.exists(claim) or fs.exists(target):
            return False
        raise
    try:
        if fs.exists(target):
            return False
        if not fs.rename(src, target):
            raise RuntimeError(f"could not publish {staging} as {target}")
        return True
    finally:
        fs.delete(claim, False)


def write_snapshots(tables: dict[str, DataFrame],
                    partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Publish the next version of several tables, given by path.

    All are written before the first is published, so rows that fail the job leave
    every table as it was.  Returns the path of each new version.
    """
    staged = {}
    for path, df in tables.items():
        root = path.rstrip("/")
        staged[root] = f"{root}/_staging-{uuid.uuid4().hex}"
        write_table(df, staged[root], partition_by=(partition_by or {}).get(path))
    published = {}
    for (path, df), (root, staging) in zip(tables.items(), staged.items()):
        spark = df.sparkSession
        version = (versions(spark, root) or [0])[-1] + 1
        while not publish(spark, staging, root, version):
            version += 1
        published[path] = f"{root}/version={version}"
    return published


def write_snapshot(df: DataFrame, table_path: str,
                   partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as the next version of the table; returns its path."""
    return write_snapshots({table_path: df}, {table_path: partition_by})[table_path]


def read_snapshot(spark: SparkSession, table_path: str,
                  schema: StructType | None = None) -> DataFrame:
    """The latest published version of a snapshot table.

    A partitioned table without rows has no file to take its schema from; give it.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(latest_version_path(spark, table_path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Persist a table as Parquet with an explicit save mode.

    Rows are first gathered by partition value, so that the number of files follows
    the size of the table; large values are split over several tasks.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder with a header and read it back.

    Dates print as ``yyyy-MM-dd``, decimals keep their scale (two places for
    money), NULL is an empty field, and fields holding commas or quotes are
    double-quoted.  The returned DataFrame is the file read back with the
    original schema, so it holds exactly the rows written.
    """
    (df.write.mode("errorifexists")
     .option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("quote", '"').option("escape", '"').option("nullValue", "")
     .csv(path))
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("dateFormat", "yyyy-MM-dd").option("quote", '"')
            .option("escape", '"').option("mode", "FAILFAST").csv(path))


def read_csv_by_position(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files with a header line as text columns, named by their place.

    Names in the header may be misspelt; they are replaced.  A line with more or
    fewer fields than the header fails the job.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("mode", "FAILFAST").option("columnPruning", False).csv(path))
    if len(raw.columns) != len(columns):
        raise ValueError(f"{path} has {len(raw.columns)} columns, not {len(columns)}: {raw.columns}")
    return rename_columns(raw, dict(zip(raw.columns, columns)))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV delivery with a header, inferring column types (exploration)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("quote", '"').option("escape", '"').csv(path))
