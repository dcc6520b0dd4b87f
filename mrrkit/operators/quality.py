"""Load audits: counts, missing values, key and reference checks, profiles.

Audits of the ledger that join another table first reduce the ledger to one
row per key value with its row count, so a heavy key never lands whole in one
join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.expressions import MONEY, month_start
from mrrkit.functions.parsing import clean_text
from mrrkit.functions.sqltext import REVENUE, month
from mrrkit.sources.tables import CUSTOMERS_SCHEMA, REVENUE_SCHEMA, SUBSCRIPTIONS_SCHEMA

REVENUE_LINE_COLUMNS = ["subscription_id", "customer_id", "revenue_date",
                        "revenue_type", "monthly_fee", "amount"]


def _one_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def table_row_counts(customers: DataFrame, subscriptions: DataFrame,
                     revenue: DataFrame) -> DataFrame:
    """Rows in each loaded table, repeated rows included."""
    parts = [_one_count(df).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in (("customers", customers),
                              ("subscriptions", subscriptions),
                              ("revenue", revenue))]
    return reduce(DataFrame.unionByName, parts)


def missing_signup_count(customers: DataFrame) -> DataFrame:
    """Customer rows without a signup date (repeated rows each count)."""
    return _one_count(customers.where(F.col("signup_date").isNull()))


def missing_amount_count(revenue: DataFrame,
                         revenue_type: str = "subscription") -> DataFrame:
    """Rows of exactly ``revenue_type`` (case and spaces matter) with no amount."""
    return _one_count(revenue.where((F.col("revenue_type") == revenue_type)
                                    & F.col("amount").isNull()))


def _rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def _orphan_rows(child: DataFrame, key: str, parent: DataFrame,
                 parent_key: str | None = None) -> DataFrame:
    """Child rows (counted) whose key has no parent; NULL keys never match."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).distinct()
    return (_rows_per_key(child, key)
            .join(parent_keys, key, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count")))


def orphan_revenue_count(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Ledger rows whose customer id is NULL or not in the customer table."""
    return _orphan_rows(revenue, "customer_id", customers)


def billing_reconciliation(subscriptions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Billed subscription months whose charges don't add up to the fee.

    Only revenue of type "subscription" counts, in any case and with spaces around it;
    repeated rows count each time.  Returned are unpaid, underpaid and double-charged
    months (``difference`` is what was received minus the fee), and, with a NULL
    difference, months without fee and charges of unknown subscriptions.

    Charges are added up before the join, those without subscription in one row.
    """
    kind = F.lower(clean_text(F.col("revenue_type")))
    charges = (revenue.where(kind == "subscription").groupBy("subscription_id")
               .agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("received")))
    billed = subscriptions.select("subscription_id", "customer_id", "subscription_month", "monthly_fee")
    received = F.coalesce("received", F.lit(0)).cast(MONEY)
    return (billed.join(charges, "subscription_id", "full_outer")
            .select(*billed.columns, F.coalesce("charges", F.lit(0)).alias("charges"), received.alias("received"),
                    (received - F.col("monthly_fee")).cast(MONEY).alias("difference"))
            .where(F.col("difference").isNull() | (F.col("difference") != 0)))


def load_report(customers: DataFrame, subscriptions: DataFrame,
                revenue: DataFrame) -> DataFrame:
    """What a load brought in: ``check`` and ``row_count``, for a look after every load."""
    counts = table_row_counts(customers, subscriptions, revenue).select(
        F.concat(F.lit("rows in "), "table_name").alias("check"), "row_count")
    found = {"customers without signup date": missing_signup_count(customers),
             "subscription revenue without amount": missing_amount_count(revenue),
             "revenue without known customer": orphan_revenue_count(revenue, customers)}
    return reduce(DataFrame.unionByName, [counts, *[
        df.select(F.lit(check).alias("check"), "row_count") for check, df in found.items()]])


def foreign_key_violations(customers: DataFrame, subscriptions: DataFrame,
                           revenue: DataFrame) -> DataFrame:
    """Rows whose non-NULL reference has no parent, for the three relations."""
    checks = [
        ("subscriptions.customer_id", subscriptions, "customer_id", customers),
        ("revenue.customer_id", revenue, "customer_id", customers),
        ("revenue.subscription_id", revenue, "subscription_id", subscriptions),
    ]
    parts = [_orphan_rows(child.where(F.col(key).isNotNull()), key, parent)
             .select(F.lit(name).alias("relation"), "row_count")
             for name, child, key, parent in checks]
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once, plus the NULL key if present."""
    return (_rows_per_key(df, key)
            .where((F.col("n") > 1) | F.col(key).isNull())
            .select(key, F.col("n").alias("row_count")))


def key_violations(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Primary-key values that repeat, plus one row per table for NULL keys."""
    parts = []
    for name, df, key in (("customers", customers, "customer_id"),
                          ("subscriptions", subscriptions, "subscription_id")):
        parts.append(primary_key_violations(df, key)
                     .select(F.lit(name).alias("table_name"),
                             F.col(key).cast("string").alias("key_value"),
                             "row_count"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_revenue_rows(revenue: DataFrame) -> DataFrame:
    """Groups of ledger rows identical in every column but ``revenue_id``.

    Compare the ledger as stored (dates not normalised); NULL equals NULL.
    """
    return (revenue.groupBy(*REVENUE_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("revenue_id").alias("min_revenue_id"))
            .where(F.col("copies") >= 2))


def unbilled_subscription_months(subscriptions: DataFrame,
                                 revenue: DataFrame) -> DataFrame:
    """Billed subscription months without any ledger row for that customer
    and month.  Rows with a NULL customer id are always listed."""
    billed = (revenue.select("customer_id",
                             month_start("revenue_date").alias("subscription_month"))
              .where(F.col("customer_id").isNotNull()
                     & F.col("subscription_month").isNotNull())
              .distinct())
    return subscriptions.join(billed, ["customer_id", "subscription_month"],
                              "left_anti").select(
        "subscription_id", "customer_id", "subscription_month", "monthly_fee")


def preview_rows(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-n)."""
    return (df.orderBy(order_by) if order_by else df).limit(n)


def preview_revenue(revenue: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` ledger rows with the smallest revenue ids, unchanged."""
    return preview_rows(revenue, n, "revenue_id")


def first_revenue_months(revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest distinct revenue months, ascending."""
    return (revenue.select(month_start("revenue_date").alias("revenue_date"))
            .where(F.col("revenue_date").isNotNull())
            .distinct()
            .orderBy("revenue_date")
            .limit(n))


def table_profile_of(name: str, df: DataFrame) -> DataFrame:
    """Type, non-NULL count and row count of every column, in one scan."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}")
                      for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"__c{i}").alias("non_null_count"))
                     for i, f in enumerate(fields)])
    return (counts.select(F.explode(rows).alias("c"), "__rows")
            .select(F.lit(name).alias("table_name"), "c.column_name", "c.data_type",
                    "c.non_null_count", F.col("__rows").alias("row_count")))


def table_profile(customers: DataFrame, subscriptions: DataFrame,
                  revenue: DataFrame) -> DataFrame:
    """Profile of every column of the three tables."""
    return reduce(DataFrame.unionByName,
                  [table_profile_of("dim_customers", customers),
                   table_profile_of("dim_subscriptions", subscriptions),
                   table_profile_of("fact_revenue", revenue)])


# The same audits as SQL over the stored tables, for cross-checking in DuckDB.
TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'subscriptions', count(*) FROM dim_subscriptions
UNION ALL SELECT 'revenue', count(*) FROM fact_revenue
"""

MISSING_SIGNUP_COUNT_SQL = (
    "SELECT count(*) AS row_count FROM dim_customers WHERE signup_date IS NULL")

MISSING_AMOUNT_COUNT_SQL = """
SELECT count(*) AS row_count FROM fact_revenue
WHERE revenue_type = 'subscription' AND amount IS NULL
"""

ORPHAN_REVENUE_COUNT_SQL = """
SELECT count(*) AS row_count FROM fact_revenue r
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = r.customer_id)
"""

PREVIEW_REVENUE_SQL = "SELECT * FROM fact_revenue ORDER BY revenue_id LIMIT 5"

FIRST_REVENUE_MONTHS_SQL = f"""
SELECT DISTINCT {month('revenue_date')} AS revenue_date FROM fact_revenue
WHERE revenue_date IS NOT NULL ORDER BY 1 LIMIT 10
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null_count, "
    f"count(*) AS row_count FROM {table}"
    for table, schema in (("dim_customers", CUSTOMERS_SCHEMA),
                          ("dim_subscriptions", SUBSCRIPTIONS_SCHEMA),
                          ("fact_revenue", REVENUE_SCHEMA))
    for f in schema.fields)

KEY_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value,
       count(*) AS row_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'subscriptions', subscription_id, count(*)
FROM dim_subscriptions GROUP BY subscription_id
HAVING count(*) > 1 OR subscription_id IS NULL
"""

DUPLICATE_REVENUE_ROWS_SQL = """
SELECT subscription_id, customer_id, revenue_date, revenue_type, monthly_fee, amount,
       count(*) AS copies, min(revenue_id) AS min_revenue_id
FROM fact_revenue GROUP BY ALL HAVING count(*) >= 2
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'subscriptions.customer_id' AS relation, count(*) AS row_count
FROM dim_subscriptions s WHERE s.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'revenue.customer_id', count(*) FROM fact_revenue r WHERE r.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = r.customer_id)
UNION ALL
SELECT 'revenue.subscription_id', count(*) FROM fact_revenue r
WHERE r.subscription_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_subscriptions s WHERE s.subscription_id = r.subscription_id)
"""

UNBILLED_SUBSCRIPTION_MONTHS_SQL = f"""
SELECT s.subscription_id, s.customer_id, s.subscription_month, s.monthly_fee
FROM dim_subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM fact_revenue r WHERE r.customer_id = s.customer_id
                  AND {month('r.revenue_date')} = s.subscription_month)
"""

NORMALIZE_REVENUE_MONTH_SQL = f"SELECT * FROM {REVENUE}"

BILLING_RECONCILIATION_SQL = r"""
WITH charges AS (
  SELECT subscription_id, count(*) AS charges, sum(amount) AS received FROM fact_revenue
  WHERE lower(regexp_replace(revenue_type, '^\s+|\s+$', '', 'g')) = 'subscription' GROUP BY 1),
both_sides AS (
  SELECT coalesce(s.subscription_id, c.subscription_id) AS subscription_id, s.customer_id, s.subscription_month,
         s.monthly_fee, coalesce(c.charges, 0) AS charges, CAST(coalesce(c.received, 0) AS DECIMAL(20,2)) AS received
  FROM dim_subscriptions s FULL JOIN charges c ON s.subscription_id = c.subscription_id)
SELECT *, CAST(received - monthly_fee AS DECIMAL(20,2)) AS difference
FROM both_sides WHERE received IS DISTINCT FROM monthly_fee
"""
