"""The three tables every metric reads.

``customers`` (one row per customer; exact duplicate rows are possible),
``subscriptions`` (one row per billed customer-month) and ``revenue`` (the
ledger, the large fact table).  Metrics expect revenue dates on the first of
their month; :func:`normalize_revenue_month` does that and is idempotent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.functions.expressions import month_start

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("monthly_fee", T.DecimalType(10, 2)),
    T.StructField("acquisition_cost", T.DecimalType(10, 2)),
    T.StructField("churn_date", T.DateType()),
])

SUBSCRIPTIONS_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("subscription_month", T.DateType()),
    T.StructField("monthly_fee", T.DecimalType(10, 2)),
])

REVENUE_SCHEMA = T.StructType([
    T.StructField("revenue_id", T.LongType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("revenue_date", T.DateType()),
    T.StructField("revenue_type", T.StringType()),
    T.StructField("monthly_fee", T.DecimalType(10, 2)),
    T.StructField("amount", T.DecimalType(10, 2)),
])

# File names of the tables inside a data folder.
CUSTOMERS_TABLE = "dim_customers"
SUBSCRIPTIONS_TABLE = "dim_subscriptions"
REVENUE_TABLE = "fact_revenue"
PLAN_CHANGES_TABLE = "dim_plan_changes"
LANDING_CUSTOMERS_TABLE = "landing_customers"
LANDING_SUBSCRIPTIONS_TABLE = "landing_subscriptions"
LANDING_REVENUE_TABLE = "landing_revenue"


class Tables(NamedTuple):
    customers: DataFrame
    subscriptions: DataFrame
    revenue: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS_TABLE)


def read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIPTIONS_TABLE)


def read_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as stored (dates not yet moved to the first of the month)."""
    return read_table(spark, data_dir, REVENUE_TABLE)


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Customers, subscriptions and month-normalised revenue of a data folder."""
    return Tables(read_customers(spark, data_dir),
                  read_subscriptions(spark, data_dir),
                  normalize_revenue_month(read_revenue(spark, data_dir)))


def normalize_revenue_month(revenue: DataFrame) -> DataFrame:
    """Move every ``revenue_date`` to the first day of its month.

    One output row per input row, all other columns unchanged; applying it
    twice equals applying it once.
    """
    return revenue.withColumn("revenue_date", month_start("revenue_date"))


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id``.

    Rows repeating a customer id are exact copies, so keeping any one of them
    is exact.  The de-duplication hash-partitions customers by id, which the
    joins on ``customer_id`` downstream reuse.
    """
    return customers.dropDuplicates(["customer_id"])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns (e.g. correct misspelt names of a delivered file)."""
    return df.withColumnsRenamed(mapping)


# Hash buckets in which rows are numbered; each month has its own.
BUCKETS = 1024
# Copies of one row that a single task writes at most.
COPIES = 100_000


def assign_revenue_id(df: DataFrame, column: str = "revenue_id",
                      first_by: str | None = None) -> DataFrame:
    """Number the rows 1, 2, 3, ... by what they hold.

    The same rows get the same ids however they are split over files and
    tasks; equal rows share a run of ids.  With ``first_by`` (the revenue
    month) ids grow with that column, so rows of later months added later
    leave all earlier ids as they are.

    Equal rows are counted first, so that copies of one line, however many,
    are a single row until they get their ids.  Distinct rows are sorted only
    within hash buckets; the sizes of the buckets, at most ``BUCKETS`` for each
    value of ``first_by``, give the number at which each bucket starts.
    """
    content = df.columns
    lead = F.col(first_by) if first_by else F.lit(0)
    place = [lead.alias("_lead"), F.pmod(F.xxhash64(*content), F.lit(BUCKETS)).alias("_bucket")]
    rows = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies")).select("*", *place)
    earlier = Window.orderBy("_lead", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.select(*place).groupBy("_lead", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
              .select(F.col("_lead").alias("_of"), F.col("_bucket").alias("_in"),
                      F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")))
    before = (Window.partitionBy("_lead", "_bucket").orderBy(*content)
              .rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("_start") + F.coalesce(F.sum("_copies").over(before), F.lit(0)) + 1
    numbered = (rows.join(F.broadcast(starts), rows["_lead"].eqNullSafe(F.col("_of"))
                          & (F.col("_bucket") == F.col("_in")))
                .withColumn("_first", first)
                .withColumn("_last", F.col("_first") + F.col("_copies") - 1))

    def spread(some: DataFrame) -> DataFrame:
        return some.select(F.explode(F.sequence("_first", "_last")).alias(column), *content)

    parts = (numbered.where(F.col("_copies") > COPIES)
             .withColumn("_from", F.explode(F.sequence("_first", "_last", F.lit(COPIES))))
             .withColumn("_last", F.least("_last", F.col("_from") + COPIES - 1))
             .withColumn("_first", F.col("_from")).repartition("_first"))
    return spread(numbered.where(F.col("_copies") <= COPIES)).unionByName(spread(parts))
