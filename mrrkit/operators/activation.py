"""Activation and churn: who starts paying, how fast, and who leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.frames import attach_row
from mrrkit.functions.expressions import RATE, exact_mean, month_age, month_start, ratio
from mrrkit.functions.sqltext import CUSTOMERS, REVENUE, age, half_up, int_mean, month
from mrrkit.sources.tables import distinct_customers

QUARTILES = [0.25, 0.5, 0.75]


def total_customers(customers: DataFrame) -> DataFrame:
    """Number of distinct customers, paying or not."""
    return customers.agg(F.count_distinct("customer_id").alias("total_customers"))


def activated_customers(revenue: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids with any revenue row, any amount."""
    return revenue.agg(F.count_distinct("customer_id").alias("activated_customers"))


def activation_rate(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Activated over total customers, 4 places.

    There is deliberately no join: revenue of ids missing from the customer
    table still counts, so the rate can exceed 1.
    """
    both = attach_row(total_customers(customers), activated_customers(revenue))
    return both.select(ratio("activated_customers", "total_customers", 4)
                       .alias("activation_rate"))


def early_churn_rate(customers: DataFrame, days: int = 90) -> DataFrame:
    """Share of all customers whose churn date is within ``days`` of signup.

    Day ``days`` itself counts, as does churn before signup; customers with
    missing dates stay in the denominator.
    """
    early = F.col("churn_date") <= F.date_add("signup_date", days)
    return (distinct_customers(customers)
            .agg(F.count_if(early).alias("n"), F.count(F.lit(1)).alias("d"))
            .select(ratio("n", "d", 4).alias("early_churn_rate")))


def avg_months_to_first_revenue(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Mean calendar months from signup to first revenue over paying customers."""
    first = (revenue.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.min("revenue_date").alias("first_month")))
    joined = first.join(distinct_customers(customers), "customer_id")
    return joined.agg(exact_mean(month_age("first_month"), 2)
                      .alias("avg_months_to_first_revenue"))


def first_subscription_month(subscriptions: DataFrame) -> DataFrame:
    """Earliest billed month of every non-NULL customer id in subscriptions."""
    return (subscriptions.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("subscription_month").alias("first_subscription_month")))


def days_to_activate(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every customer with its first subscription month and the lag in days.

    The lag compares a month start with an exact signup day, so it is negative
    for a mid-month signup billed from that month; NULL if never billed.
    """
    first = first_subscription_month(subscriptions)
    return (distinct_customers(customers)
            .join(first, "customer_id", "left")
            .withColumn("days_to_activate",
                        F.datediff("first_subscription_month", "signup_date")
                        .cast("int")))


def months_to_activate(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``days_to_activate`` plus the signup month and the lag in calendar months."""
    return (days_to_activate(customers, subscriptions)
            .withColumn("signup_month", month_start("signup_date"))
            .withColumn("months_to_activate",
                        month_age("first_subscription_month")))


def describe(values: Column) -> list[Column]:
    """count, mean, sample std, min, interpolated quartiles and max.

    Quartiles interpolate linearly at position ``q * (count - 1)`` of the
    sorted values (the exact ``percentile`` aggregate), which is what a pandas
    ``describe()`` reports; Spark's ``summary()`` would not interpolate.
    The exact percentile keeps one counter per distinct value, and lags in
    days or months have only a few thousand distinct values.
    """
    v = values.cast("double")
    q = F.percentile(v, QUARTILES)
    return [F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
            q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"),
            F.max(v).alias("max")]


def days_to_activate_summary(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Descriptive statistics of the non-NULL day lags."""
    return days_to_activate(customers, subscriptions).agg(
        *describe(F.col("days_to_activate")))


def months_to_activate_summary(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Descriptive statistics of the non-NULL month lags."""
    return months_to_activate(customers, subscriptions).agg(
        *describe(F.col("months_to_activate")))


def months_to_activate_distribution(customers: DataFrame,
                                    subscriptions: DataFrame) -> DataFrame:
    """Customers per month lag, NULL lags left out, ordered by lag."""
    return (months_to_activate(customers, subscriptions)
            .where(F.col("months_to_activate").isNotNull())
            .groupBy("months_to_activate")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("months_to_activate"))


def subscription_activation_rate(customers: DataFrame,
                                 subscriptions: DataFrame) -> DataFrame:
    """Share of customers with any billed month, unrounded (a double)."""
    return days_to_activate(customers, subscriptions).agg(
        F.avg(F.col("first_subscription_month").isNotNull().cast("int"))
        .alias("activation_rate"))


def churn_rate_overall(customers: DataFrame) -> DataFrame:
    """Customers with any churn date over all customers, 4 places."""
    return (distinct_customers(customers)
            .agg(F.count("churn_date").alias("churned_customers"),
                 F.count(F.lit(1)).alias("total_customers"))
            .withColumn("churn_rate",
                        ratio("churned_customers", "total_customers", 4)))


def churn_timing_distribution(customers: DataFrame) -> DataFrame:
    """Churned customers by calendar months from signup month to churn month."""
    return (distinct_customers(customers)
            .where(F.col("churn_date").isNotNull() & F.col("signup_date").isNotNull())
            .groupBy(month_age("churn_date").alias("months_to_churn"))
            .agg(F.count(F.lit(1)).alias("churned_customers"))
            .orderBy("months_to_churn"))


def tenure_activation_rate(customers: DataFrame, min_tenure_days: int = 30,
                           as_of: str | None = None) -> DataFrame:
    """Share of customers who stayed longer than ``min_tenure_days``.

    Tenure runs from signup to the churn date or to ``as_of`` (``yyyy-MM-dd``),
    whichever is earlier.  By default ``as_of`` is the latest signup date, so
    the figure depends only on the data, not on the day the job runs.
    Customers without a signup date have unknown tenure and are not counted
    as activated; they stay in the denominator.
    """
    dc = distinct_customers(customers)
    day = F.lit(as_of).cast("date") if as_of else F.max("signup_date")
    tenure = F.datediff(F.least("churn_date", "as_of_date"), "signup_date")
    return (attach_row(dc, dc.agg(day.alias("as_of_date")))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(tenure > min_tenure_days).alias("activated_customers"),
                 F.first("as_of_date").alias("as_of_date"))
            .select(F.lit(min_tenure_days).alias("min_tenure_days"),
                    "as_of_date", "customers", "activated_customers",
                    ratio("activated_customers", "customers", 4)
                    .cast(RATE).alias("tenure_activation_rate")))


# The same metrics as SQL over the stored tables, for cross-checking in DuckDB.

TOTAL_CUSTOMERS_SQL = "SELECT count(DISTINCT customer_id) AS total_customers FROM dim_customers"

ACTIVATED_CUSTOMERS_SQL = (
    "SELECT count(DISTINCT customer_id) AS activated_customers FROM fact_revenue")

ACTIVATION_RATE_SQL = f"""
SELECT {half_up('a.n', 't.n', 4)} AS activation_rate
FROM (SELECT count(DISTINCT customer_id) AS n FROM fact_revenue) a,
     (SELECT count(DISTINCT customer_id) AS n FROM dim_customers) t
"""

EARLY_CHURN_RATE_SQL = f"""
SELECT {half_up('count_if(churn_date <= signup_date + 90)', 'count(*)', 4)} AS early_churn_rate
FROM {CUSTOMERS}
"""

AVG_MONTHS_TO_FIRST_REVENUE_SQL = f"""
SELECT {int_mean('a')} AS avg_months_to_first_revenue
FROM (SELECT {age('f.first_month', 'c.signup_date')} AS a
      FROM (SELECT customer_id, min(revenue_date) AS first_month FROM {REVENUE}
            WHERE customer_id IS NOT NULL GROUP BY customer_id) f
      JOIN {CUSTOMERS} c USING (customer_id))
"""

FIRST_SUBSCRIPTION_MONTH_SQL = """
SELECT customer_id, min(subscription_month) AS first_subscription_month
FROM dim_subscriptions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

DAYS_TO_ACTIVATE_SQL = f"""
SELECT c.customer_id, c.signup_date, c.plan_type, c.monthly_fee, c.acquisition_cost,
       c.churn_date, f.first_subscription_month,
       CAST(f.first_subscription_month - c.signup_date AS INTEGER) AS days_to_activate
FROM {CUSTOMERS} c LEFT JOIN ({FIRST_SUBSCRIPTION_MONTH_SQL}) f
  ON c.customer_id = f.customer_id
"""

MONTHS_TO_ACTIVATE_SQL = f"""
SELECT d.*, {month('d.signup_date')} AS signup_month,
       {age('d.first_subscription_month', 'd.signup_date')} AS months_to_activate
FROM ({DAYS_TO_ACTIVATE_SQL}) d
"""


def _describe_sql(source: str, col: str) -> str:
    return f"""
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST({col} AS DOUBLE) AS v FROM ({source}) WHERE {col} IS NOT NULL)
"""


DAYS_TO_ACTIVATE_SUMMARY_SQL = _describe_sql(DAYS_TO_ACTIVATE_SQL, "days_to_activate")
MONTHS_TO_ACTIVATE_SUMMARY_SQL = _describe_sql(MONTHS_TO_ACTIVATE_SQL, "months_to_activate")

MONTHS_TO_ACTIVATE_DISTRIBUTION_SQL = f"""
SELECT months_to_activate, count(*) AS count FROM ({MONTHS_TO_ACTIVATE_SQL})
WHERE months_to_activate IS NOT NULL GROUP BY months_to_activate
"""

SUBSCRIPTION_ACTIVATION_RATE_SQL = f"""
SELECT avg(CASE WHEN first_subscription_month IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE
       AS activation_rate
FROM ({DAYS_TO_ACTIVATE_SQL})
"""

CHURN_RATE_OVERALL_SQL = f"""
SELECT count(churn_date) AS churned_customers, count(*) AS total_customers,
       {half_up('count(churn_date)', 'count(*)', 4)} AS churn_rate
FROM {CUSTOMERS}
"""

CHURN_TIMING_DISTRIBUTION_SQL = f"""
SELECT {age('churn_date')} AS months_to_churn, count(*) AS churned_customers
FROM {CUSTOMERS} WHERE churn_date IS NOT NULL AND signup_date IS NOT NULL
GROUP BY 1
"""


def churn_by_plan(customers: DataFrame) -> DataFrame:
    """Churned customers over all customers per plan (exact text), 4 places."""
    return (distinct_customers(customers).groupBy("plan_type")
            .agg(F.count("churn_date").alias("churned_customers"),
                 F.count(F.lit(1)).alias("total_customers"))
            .withColumn("churn_rate", ratio("churned_customers", "total_customers", 4))
            .orderBy("plan_type"))


CHURN_BY_PLAN_SQL = f"""
SELECT plan_type, count(churn_date) AS churned_customers, count(*) AS total_customers,
       {half_up('count(churn_date)', 'count(*)', 4)} AS churn_rate
FROM {CUSTOMERS} GROUP BY plan_type
"""
