"""The shared intermediate grains: customer-month and customer.

Every revenue metric is computed from one of these reductions of the ledger
rather than from raw rows joined to customers.  Reducing first matters at
scale: the ledger can hold one account with a third of all rows, and a join of
raw rows on ``customer_id`` would send that account to a single task.  A
``groupBy`` with partial (map-side) aggregation collapses it to one row per
task before the shuffle, and the joins downstream only see at most one row per
customer and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.expressions import MONEY, month_age, month_start, ratio
from mrrkit.functions.sqltext import CUSTOMERS, REVENUE, age, money_mean, month
from mrrkit.sources.tables import distinct_customers


def revenue_customer_months(revenue: DataFrame) -> DataFrame:
    """One row per (customer_id, revenue month), NULL ids and months included.

    ``revenue`` is the sum of non-NULL amounts (NULL if all are NULL),
    ``amount_rows`` the number of non-NULL amounts and ``rows`` all rows.
    """
    return (revenue.groupBy("customer_id", "revenue_date")
            .agg(F.sum("amount").cast(MONEY).alias("revenue"),
                 F.count("amount").alias("amount_rows"),
                 F.count(F.lit(1)).alias("rows")))


def as_ledger(months: DataFrame) -> DataFrame:
    """Customer-month sums in the shape of a ledger.

    Every metric that only adds up amounts gives the same result on it as on the
    ledger itself, which is many times larger.
    """
    return months.select("customer_id", "revenue_date", F.col("revenue").alias("amount"))


def customer_totals(revenue: DataFrame) -> DataFrame:
    """One row per customer_id of the ledger (all NULL ids form one group).

    ``total`` is the sum of non-NULL amounts, NULL if there are none;
    ``amount_rows`` counts the non-NULL amounts.
    """
    return (revenue.groupBy("customer_id")
            .agg(F.sum("amount").cast(MONEY).alias("total"),
                 F.count("amount").alias("amount_rows")))


def customer_value(revenue: DataFrame) -> DataFrame:
    """Per customer: distinct active months, total revenue, mean amount per row.

    One row per ``customer_id`` in the ledger, all NULL ids forming one row.
    ``avg_monthly_revenue`` is the mean amount per revenue row (not total over
    months), rounded half away from zero to 2 places.
    """
    return value_of_months(revenue_customer_months(revenue))


def value_of_months(months: DataFrame) -> DataFrame:
    """:func:`customer_value` from the rows of :func:`revenue_customer_months`."""
    return (months.groupBy("customer_id")
            .agg(F.count("revenue_date").alias("active_months"),
                 F.sum("revenue").cast(MONEY).alias("total_revenue"),
                 ratio(F.sum("revenue"), F.sum("amount_rows"), 2)
                 .alias("avg_monthly_revenue")))


def _by_customer(months: DataFrame) -> DataFrame:
    """Customer-months dealt by customer over all of the session's shuffle partitions.

    They pack so well that partitions merged up to a size in bytes would hold millions
    of rows, and joining and adding them up takes many times their packed size in memory.
    A partition count that is asked for is kept as it is.
    """
    partitions = int(months.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return months.repartition(partitions, "customer_id")


def _joined_months(customers: DataFrame, revenue: DataFrame, *attributes: str) -> DataFrame:
    cm = (revenue.where(F.col("customer_id").isNotNull())
          .groupBy("customer_id", "revenue_date")
          .agg(F.sum("amount").alias("revenue")))
    signups = distinct_customers(customers).select("customer_id", "signup_date", *attributes)
    return _by_customer(cm).join(signups, "customer_id")


def _timeline(months: DataFrame, *attributes: str) -> DataFrame:
    return months.select("customer_id", *attributes,
                         month_start("signup_date").alias("cohort_month"),
                         month_age("revenue_date").alias("months_since_signup"),
                         F.col("revenue").cast(MONEY).alias("monthly_revenue"))


def cohort_customer_months(customers: DataFrame, revenue: DataFrame, *attributes: str) -> DataFrame:
    """The rows of :func:`customer_month_revenue` whose cohort is known.

    ``attributes`` are further columns of ``customers`` to keep.  With a signup date
    each revenue month has its own age, and revenue without a date is one row of
    unknown age, so the joined customer-months are already the answer.
    """
    signed_up = customers.where(F.col("signup_date").isNotNull())
    return _timeline(_joined_months(signed_up, revenue, *attributes), *attributes)


def dated_customer_months(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """The rows of :func:`customer_month_revenue` whose age is known.

    With both the signup and the revenue date known, the age is one-to-one
    with the revenue month, so the customer-month aggregate is already the
    answer and no union with undated rows is planned.  Metrics that only look
    at ages read this instead of the full timeline.
    """
    return cohort_customer_months(customers, revenue.where(F.col("revenue_date").isNotNull()))


def customer_month_revenue(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Revenue timeline per customer and month since signup.

    Revenue joins customers by id (unknown and NULL ids drop out).  One row per
    (customer_id, months_since_signup) with the customer's ``cohort_month``
    and ``monthly_revenue`` = sum of non-NULL amounts.  A customer without a
    signup date has one row with NULL cohort and age.
    """
    # With a signup date the joined rows are already one per customer and age.  Without
    # one, the earliest row stands for all of the customer's months.  The join leaves
    # rows in order of customer, so a window holds one customer at a time, where
    # grouping would hold all customer-months of a partition in memory.
    months, customer = _joined_months(customers, revenue), Window.partitionBy("customer_id")
    dated = F.col("signup_date").isNotNull()
    return _timeline(months.withColumn("_first", F.min("revenue_date").over(customer))
                     .withColumn("_total", F.sum("revenue").over(customer))
                     .where(dated | F.col("revenue_date").eqNullSafe(F.col("_first")))
                     .withColumn("revenue", F.when(dated, F.col("revenue")).otherwise(F.col("_total"))))


# The same grains as SQL over the stored tables, for cross-checking in DuckDB.
CUSTOMER_MONTH_REVENUE_SQL = f"""
SELECT r.customer_id, {month('c.signup_date')} AS cohort_month,
       {age('r.revenue_date', 'c.signup_date')} AS months_since_signup,
       CAST(sum(r.amount) AS DECIMAL(20,2)) AS monthly_revenue
FROM {REVENUE} r JOIN {CUSTOMERS} c ON r.customer_id = c.customer_id
GROUP BY ALL
"""

CUSTOMER_VALUE_SQL = f"""
SELECT customer_id, count(DISTINCT revenue_date) AS active_months,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       {money_mean('amount')} AS avg_monthly_revenue
FROM {REVENUE} GROUP BY customer_id
"""
