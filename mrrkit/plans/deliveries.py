"""A store of current tables that deliveries bring up to date.

A store is a folder of numbered versions.  Each delivery publishes one version with a
single rename, so all its tables change together or, if the job stops, not at all.

============================  ====================================================
``customers``                 current customers, each with the line that set it
``subscriptions``             current subscriptions, likewise
``revenue``                   the revenue rows that this delivery added
``revenue_lines``             keys of the revenue lines that it brought
``quarantine``                its rejected lines, with the reason
``revenue_months``            revenue per customer and calendar month, so far
``customer_month_revenue``    revenue per customer and month since signup
``mrr``, ``arpu``,            metrics derived from the two tables above
``cohort_retention``
============================  ====================================================

The ledger is the ``revenue`` of all versions together.  It is only appended to and
never read again: a delivery adds its own rows to ``revenue_months``, which has one row
per customer and month, and derives the rest from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.functions.expressions import MONEY
from mrrkit.operators import cohorts, grain, revenue
from mrrkit.session import run_folder
from mrrkit.sources import landing, sinks, tables

LINE = T.StructType([T.StructField("ingested_at", T.TimestampType()), T.StructField("record_id", T.LongType())])
LINES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_key", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("record_id", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("reject_reason", T.StringType()), T.StructField("fields", T.StringType())])


class _Version:
    """The next version of a store, while its tables are written."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self._root = spark, store.rstrip("/")
        self._earlier = sinks.versions(spark, self._root)
        self._staging = f"{self._root}/_staging-{uuid.uuid4().hex}"

    def current(self, name: str) -> DataFrame:
        """A table as the last delivery left it."""
        return self.spark.read.parquet(f"{self._root}/version={self._earlier[-1]}/{name}")

    def added(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows that all earlier deliveries added to a table."""
        return self.spark.read.schema(schema).parquet(
            *[f"{self._root}/version={v}/{name}" for v in self._earlier])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self._staging}/{name}"
        sinks.write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_revenue(self, rows: DataFrame) -> DataFrame:
        """Rows of a month lie in the same files, so that reading some months skips the others."""
        return self.write("revenue", rows.hint("rebalance", "revenue_date"))

    def publish(self) -> None:
        version = (self._earlier or [0])[-1] + 1
        if not sinks.publish(self.spark, self._staging, self._root, version):
            raise RuntimeError(f"{self._root} changed while a delivery was applied; apply it again")


def _write_metrics(new: _Version, customers: DataFrame, months: DataFrame) -> None:
    """The tables that follow from customers and their revenue per calendar month."""
    ledger = grain.as_ledger(months)
    timeline = new.write("customer_month_revenue", grain.customer_month_revenue(customers, ledger))
    new.write("mrr", revenue.mrr(ledger))
    new.write("arpu", revenue.arpu(ledger))
    new.write("cohort_retention", cohorts.cohort_retention_from_timeline(customers, timeline))


def create_store(store: str, customers: DataFrame, subscriptions: DataFrame, ledger: DataFrame) -> None:
    """Begin a store with loaded tables; one that exists is left as it is."""
    spark = customers.sparkSession
    if sinks.versions(spark, store):
        return
    new = _Version(spark, store)
    unset = F.lit(None).cast(LINE).alias("line")
    current = new.write("customers", tables.distinct_customers(customers).select(*tables.CUSTOMERS_SCHEMA.names, unset))
    new.write("subscriptions", subscriptions.select(*tables.SUBSCRIPTIONS_SCHEMA.names, unset))
    rows = new.write_revenue(tables.normalize_revenue_month(ledger).select(*tables.REVENUE_SCHEMA.names))
    new.write("revenue_lines", spark.createDataFrame([], LINES_SCHEMA))
    new.write("quarantine", spark.createDataFrame([], QUARANTINE_SCHEMA))
    _write_metrics(new, current, new.write("revenue_months", grain.revenue_customer_months(rows)))
    new.publish()


def _merged(stored: DataFrame, parsed: DataFrame, key: str) -> DataFrame:
    """Stored rows, replaced by the latest accepted line with their key if it is newer.

    The line that set a row stays with it, so a delivery applied late or again can't
    bring back old values.
    """
    values = [c for c in stored.columns if c not in (key, "line")]
    line = F.struct("ingested_at", "record_id")
    latest = (landing.accepted(parsed).groupBy(key)
              .agg(F.max_by(F.struct(*values, line.alias("line")), line).alias("latest")))
    newer = F.col("latest").isNotNull() & (F.col("line").isNull() | (F.col("latest.line") > F.col("line")))
    return stored.join(latest, key, "full_outer").select(
        key, *[F.when(newer, F.col(f"latest.{c}")).otherwise(F.col(c)).alias(c) for c in (*values, "line")])


def _rejected(feed: str, parsed: DataFrame) -> DataFrame:
    bad = landing.rejected(parsed)
    fields = F.to_json(F.struct(*[F.col(c).alias(c.removeprefix("raw_")) for c in bad.columns if c.startswith("raw_")]))
    return bad.select(F.lit(feed).alias("feed"), *landing.LINE_KEYS, "reject_reason", fields.alias("fields")).select(
        *QUARANTINE_SCHEMA.names)


def _new_revenue_lines(new: _Version, lines: DataFrame) -> DataFrame:
    """The delivered revenue lines that no earlier delivery brought, each once, with their key.

    Only keys of files that arrive again are compared.
    """
    kept = landing.drop_redeliveries(lines)
    key = F.sha2(F.to_json(F.struct("file_name", *landing.REVENUE_FIELDS)), 256)
    known = new.added("revenue_lines", LINES_SCHEMA).join(lines.select("file_name").distinct(), "file_name", "left_semi")
    return kept.withColumn("line_key", key).join(known.select("line_key"), "line_key", "left_anti")


def apply_delivery(store: str, customer_lines: DataFrame, subscription_lines: DataFrame,
                   revenue_lines: DataFrame) -> None:
    """Bring a store up to date with delivered lines.

    Customers and subscriptions take the values of their latest accepted line; every
    delivered revenue line is appended once; rejected lines are set aside.  Late revenue
    changes past months, a corrected signup date moves all months of that customer, and
    revenue of an unknown customer shows up once the customer is delivered.

    Applying a delivery again changes nothing, and applying lines in several runs, in
    the order in which they came in, gives the same tables as one run.
    """
    spark = customer_lines.sparkSession
    new = _Version(spark, store)
    people = landing.parse_customer_lines(customer_lines)
    billed = landing.parse_subscription_lines(subscription_lines)
    customers = new.write("customers", _merged(new.current("customers"), people, "customer_id"))
    new.write("subscriptions", _merged(new.current("subscriptions"), billed, "subscription_id"))

    # Written first, so that each line is parsed and compared with earlier ones only once.
    lines = new.write("_lines", _new_revenue_lines(new, revenue_lines))
    parsed = landing.parse_revenue_lines(lines)
    rows = new.write_revenue(landing.accepted_revenue(parsed))
    new.write("revenue_lines", lines.select(*LINES_SCHEMA.names))
    rejected = _rejected("customers", people).union(_rejected("subscriptions", billed)).union(_rejected("revenue", parsed))
    new.write("quarantine", rejected.join(new.added("quarantine", QUARANTINE_SCHEMA), ["feed", "record_id"], "left_anti"))

    sums = [F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("amount_rows").alias("amount_rows"), F.sum("rows").alias("rows")]
    months = (new.current("revenue_months").unionByName(grain.revenue_customer_months(rows))
              .groupBy("customer_id", "revenue_date").agg(*sums))
    _write_metrics(new, customers, new.write("revenue_months", months))
    new.publish()


def store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of a store as the last delivery left it."""
    return spark.read.parquet(f"{sinks.latest_version_path(spark, store)}/{name}")


def stored_revenue(spark: SparkSession, store: str) -> DataFrame:
    """The whole ledger of a store."""
    return _Version(spark, store).added("revenue", tables.REVENUE_SCHEMA)


def deliver(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all delivered lines of a data folder to its tables.

    Keeps the store in ``out_dir`` and returns its customer-month table.
    """
    store = out_dir or run_folder(spark, "delivery")
    loaded = [tables.read_table(spark, data_dir, name) for name in (
        tables.CUSTOMERS_TABLE, tables.SUBSCRIPTIONS_TABLE, tables.REVENUE_TABLE)]
    create_store(store, *loaded)
    apply_delivery(store, *[tables.read_table(spark, data_dir, name) for name in (
        tables.LANDING_CUSTOMERS_TABLE, tables.LANDING_SUBSCRIPTIONS_TABLE, tables.LANDING_REVENUE_TABLE)])
    return store_table(spark, store, "customer_month_revenue")
