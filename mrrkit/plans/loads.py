"""Jobs that load, merge, persist and export tables.

Each job takes ``(spark, data_dir)`` plus an optional output folder.  Without
one, outputs go to a new folder below the session's checkpoint directory
(``spark.checkpoint.dir``), so runs never overwrite each other.  Tables are
published as atomic snapshots (``sources.sinks``); the returned DataFrame is
read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.expressions import MONEY
from mrrkit.functions.parsing import parse_strictly
from mrrkit.operators import cohorts, grain, quality, revenue, segments
from mrrkit.session import run_folder
from mrrkit.sources import landing, sinks, tables


REVENUE_COLUMNS = tables.REVENUE_SCHEMA.names


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def initial_csv_load(spark: SparkSession, customers_csv: str, subscriptions_csv: str,
                     revenue_csv: str, out_dir: str | None = None) -> DataFrame:
    """Load the three CSV exports a subscription business starts from; returns the ledger.

    Fields bind by position, empty fields are NULL.  A line with a wrong number of
    fields, or text that is no valid date or number, fails the load and leaves all
    tables as they were.  Revenue dates move to the first of their month, and every
    revenue line, repeated ones too, gets an id that depends on the lines alone
    (see :func:`~mrrkit.sources.tables.assign_revenue_id`).

    Publishes ``customers``, ``subscriptions``, ``revenue`` (by month) and
    ``load_report``: row counts, and rows whose signup date, amount or customer is missing.
    """
    out = _out(spark, "initial_csv_load", out_dir)

    def typed(path: str, kinds: dict[str, str]) -> DataFrame:
        return parse_strictly(sinks.read_csv_by_position(spark, path, list(kinds)), kinds)

    subscriptions = typed(subscriptions_csv, landing.SUBSCRIPTION_FIELDS)
    lines = tables.normalize_revenue_month(
        tables.rename_columns(typed(revenue_csv, landing.REVENUE_FIELDS), {"month": "revenue_date"}))
    # Numbering reads the lines several times; stored, they are parsed once.
    parsed = run_folder(spark, "revenue_lines")
    sinks.write_table(lines, parsed)
    ledger = tables.assign_revenue_id(spark.read.schema(lines.schema).parquet(parsed), first_by="revenue_date")
    sinks.write_snapshots({
        f"{out}/customers": typed(customers_csv, landing.CUSTOMER_FIELDS),
        f"{out}/subscriptions": tables.rename_columns(subscriptions, {"month": "subscription_month"}),
        f"{out}/revenue": ledger.select(*REVENUE_COLUMNS)}, {f"{out}/revenue": ["revenue_date"]})

    customers, subscriptions = (sinks.read_snapshot(spark, f"{out}/{name}") for name in ("customers", "subscriptions"))
    revenue = sinks.read_snapshot(spark, f"{out}/revenue", tables.REVENUE_SCHEMA).select(*REVENUE_COLUMNS)
    sinks.write_snapshot(quality.load_report(customers, subscriptions, revenue), f"{out}/load_report")
    return revenue


def load_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered customer lines; quarantine rejects; write the typed table."""
    out = _out(spark, "load_customers", out_dir)
    parsed = landing.parse_customer_lines(
        tables.read_table(spark, data_dir, tables.LANDING_CUSTOMERS_TABLE))
    sinks.write_snapshot(landing.rejected(parsed), f"{out}/quarantine")
    sinks.write_snapshot(landing.accepted_customers(parsed), f"{out}/customers")
    return sinks.read_snapshot(spark, f"{out}/customers")


def load_subscriptions(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Parse delivered subscription lines; quarantine rejects; write the table."""
    out = _out(spark, "load_subscriptions", out_dir)
    parsed = landing.parse_subscription_lines(
        tables.read_table(spark, data_dir, tables.LANDING_SUBSCRIPTIONS_TABLE))
    sinks.write_snapshot(landing.rejected(parsed), f"{out}/quarantine")
    sinks.write_snapshot(landing.accepted_subscriptions(parsed), f"{out}/subscriptions")
    return sinks.read_snapshot(spark, f"{out}/subscriptions")


def load_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered revenue lines; quarantine rejects; append accepted rows
    to the revenue table, partitioned by revenue month.  Every accepted line
    is kept, repeats included."""
    out = _out(spark, "load_revenue", out_dir)
    parsed = landing.parse_revenue_lines(
        tables.read_table(spark, data_dir, tables.LANDING_REVENUE_TABLE))
    sinks.write_table(landing.rejected(parsed), f"{out}/quarantine", mode="append")
    rows = landing.accepted_revenue(parsed)
    sinks.write_table(rows, f"{out}/revenue", mode="append", partition_by=["revenue_date"])
    return spark.read.schema(rows.schema).parquet(f"{out}/revenue").select(*REVENUE_COLUMNS)


def upsert_customers(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Merge delivered customer lines into the customer table and publish it."""
    out = _out(spark, "upsert_customers", out_dir)
    lines = tables.read_table(spark, data_dir, tables.LANDING_CUSTOMERS_TABLE)
    sinks.write_snapshot(landing.rejected(landing.parse_customer_lines(lines)),
                         f"{out}/quarantine")
    merged = landing.upsert_customers(tables.read_customers(spark, data_dir), lines)
    sinks.write_snapshot(merged, f"{out}/customers")
    return sinks.read_snapshot(spark, f"{out}/customers")


def upsert_subscriptions(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Merge delivered subscription lines into the subscription table and publish it."""
    out = _out(spark, "upsert_subscriptions", out_dir)
    lines = tables.read_table(spark, data_dir, tables.LANDING_SUBSCRIPTIONS_TABLE)
    sinks.write_snapshot(landing.rejected(landing.parse_subscription_lines(lines)),
                         f"{out}/quarantine")
    merged = landing.upsert_subscriptions(tables.read_subscriptions(spark, data_dir), lines)
    sinks.write_snapshot(merged, f"{out}/subscriptions")
    return sinks.read_snapshot(spark, f"{out}/subscriptions")


def write_revenue_by_month(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Publish the month-normalised ledger partitioned by revenue month and
    report rows and amount per partition, read back from the written table."""
    out = _out(spark, "revenue_by_month", out_dir)
    normalised = tables.normalize_revenue_month(tables.read_revenue(spark, data_dir))
    sinks.write_snapshot(normalised, f"{out}/revenue", partition_by=["revenue_date"])
    written = sinks.read_snapshot(spark, f"{out}/revenue", normalised.schema)
    return (written.groupBy(F.col("revenue_date").alias("revenue_month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("amount").cast(MONEY).alias("amount_total"))
            .orderBy("revenue_month"))


def export_customer_value_csv(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Export the customer value table as CSV; returns the rows read back."""
    out = _out(spark, "customer_value_csv", out_dir)
    value = grain.customer_value(
        tables.normalize_revenue_month(tables.read_revenue(spark, data_dir)))
    return sinks.export_csv(value, f"{out}/customer_value")


def export_customer_month_revenue_csv(spark: SparkSession, data_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Export the customer-month timeline as CSV; returns the rows read back."""
    out = _out(spark, "customer_month_revenue_csv", out_dir)
    t = tables.read_tables(spark, data_dir)
    return sinks.export_csv(grain.customer_month_revenue(t.customers, t.revenue),
                            f"{out}/customer_month_revenue")


def metrics_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the customer-month table and the metric tables derived from it.

    Writes ``revenue_months`` (revenue per customer and calendar month),
    ``customer_month_revenue``, ``customer_value_segments``, ``mrr``, ``arpu`` and
    ``cohort_retention``, each replaced whole as a new snapshot version, so
    readers never see a partial refresh and a rerun after a stop republishes
    the same tables.  The ledger is read once, for the first; all others start there.
    """
    out = _out(spark, "metrics_refresh", out_dir)
    t = tables.read_tables(spark, data_dir)

    def store(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(sinks.write_snapshot(df, f"{out}/{name}"))

    months = store("revenue_months", grain.revenue_customer_months(t.revenue))
    ledger = grain.as_ledger(months)
    timeline = store("customer_month_revenue", grain.customer_month_revenue(t.customers, ledger))
    store("customer_value_segments", segments.label_value(grain.value_of_months(months)))
    store("mrr", revenue.mrr(ledger))
    store("arpu", revenue.arpu(ledger))
    store("cohort_retention", cohorts.cohort_retention_from_timeline(t.customers, timeline))
    return timeline


def late_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose MRR changes once newly delivered revenue lines are added.

    The added rows are the delivered lines kept by the landing loader:
    redelivered copies dropped, malformed lines rejected.
    """
    ledger = tables.normalize_revenue_month(tables.read_revenue(spark, data_dir))
    lines = tables.read_table(spark, data_dir, tables.LANDING_REVENUE_TABLE)
    return revenue.late_revenue_restatement(ledger, landing.kept_landing_revenue(lines))
