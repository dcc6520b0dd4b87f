"""Signup cohorts: size, activation, activity and retention by age.

A cohort is the calendar month of signup; the age of a revenue month is the
whole number of calendar months since the signup month.  "Active" means having
a revenue row that month -- the churn date plays no part, so retention can
rise again with age.  Cells without revenue are absent rather than zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.expressions import MONEY, month_age, month_start, ratio
from mrrkit.functions.sqltext import CUSTOMERS, REVENUE, age, cents, half_up, month
from mrrkit.operators.grain import (cohort_customer_months, customer_month_revenue,
                                    dated_customer_months)
from mrrkit.operators.grain import CUSTOMER_MONTH_REVENUE_SQL
from mrrkit.sources.tables import distinct_customers

COHORT_KEYS = ["cohort_month", "months_since_signup"]


def cohort_signups(customers: DataFrame) -> DataFrame:
    """Customers per signup month; NULL signups form a NULL cohort."""
    return (distinct_customers(customers)
            .groupBy(month_start("signup_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customer_signed_up"))
            .orderBy("cohort_month"))


def cohort_activated(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Customers per cohort who ever produced revenue (any amount)."""
    payers = revenue.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (distinct_customers(customers)
            .join(payers, "customer_id", "left_semi")
            .groupBy(month_start("signup_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("activated_customers"))
            .orderBy("cohort_month"))


def cohort_activity(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Distinct customers with revenue per cohort and age.

    Negative ages and the NULL cohort (with NULL age) are kept.  The
    customer-month timeline has one row per customer and age, so a plain
    count is a distinct count.
    """
    return (customer_month_revenue(customers, revenue)
            .groupBy(*COHORT_KEYS)
            .agg(F.count(F.lit(1)).alias("active_customers")))


def _cohort_sizes(customers: DataFrame, *extra_keys: str) -> DataFrame:
    return (distinct_customers(customers)
            .where(F.col("signup_date").isNotNull())
            .groupBy(*extra_keys, month_start("signup_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("cohort_size")))


def cohort_retention(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Active customers over the whole cohort (never-payers included), 4 places.

    The cohort-size table has one row per signup month, so it is broadcast.
    """
    sizes = _cohort_sizes(customers)
    return (cohort_activity(customers, revenue)
            .join(F.broadcast(sizes), "cohort_month")
            .select(*COHORT_KEYS, "active_customers",
                    ratio("active_customers", "cohort_size", 4)
                    .alias("retention_rate"))
            .orderBy(*COHORT_KEYS))


def cohort_revenue_retention(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Cohort revenue by age relative to the cohort's age-0 revenue, 4 places.

    Cohorts without an age-0 cell disappear; a zero or NULL base gives NULL.
    The base is looked up by a window over the few cells of a cohort, so the
    ledger is read once.
    """
    cells = (cohort_customer_months(customers, revenue)
             .groupBy(*COHORT_KEYS)
             .agg(F.sum("monthly_revenue").cast(MONEY).alias("cohort_revenue")))
    cohort, first = Window.partitionBy("cohort_month"), F.col("months_since_signup") == 0
    return (cells.withColumn("base_revenue", F.max(F.when(first, F.col("cohort_revenue"))).over(cohort))
            .withColumn("has_base", F.max(first).over(cohort)).where("has_base")
            .select(*COHORT_KEYS, "cohort_revenue",
                    ratio("cohort_revenue", "base_revenue", 4)
                    .alias("revenue_retention_rate"))
            .orderBy(*COHORT_KEYS))


def net_revenue_retention(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Revenue kept from each cohort's starting payers, by months since signup.

    The base of a cohort is its customers with a revenue row at age 0.  At
    every age ``n >= 0`` only those customers count: ``retained_customers``
    of them have a row at age ``n`` and ``retained_revenue`` is their revenue
    then, with refunds and credits netted because every revenue type is
    summed.  ``net_revenue_retention`` divides it by the base's age-0
    revenue, 4 places; it exceeds 1 when expansion outgrows churn and
    contraction.  Unlike :func:`cohort_revenue_retention`, customers who start
    paying after their signup month never enter the numerator.  Cohorts with
    no age-0 payer are absent; a zero or NULL base gives NULL.

    The base flag is a window over each customer's timeline, which is
    already hash-partitioned by customer and holds one row per month, so it
    adds no shuffle; the per-cohort base (one row per signup month) is
    broadcast.
    """
    per_customer = Window.partitionBy("customer_id")
    starts_paying = F.max((F.col("months_since_signup") == 0).cast("int")).over(per_customer)
    cells = (dated_customer_months(customers, revenue)
             .where(F.col("months_since_signup") >= 0)
             .withColumn("in_base", starts_paying)
             .where(F.col("in_base") == 1)
             .groupBy(*COHORT_KEYS)
             .agg(F.count(F.lit(1)).alias("retained_customers"),
                  F.sum("monthly_revenue").cast(MONEY).alias("retained_revenue")))
    base = (cells.where(F.col("months_since_signup") == 0)
            .select("cohort_month", F.col("retained_revenue").alias("base_revenue")))
    return (cells.join(F.broadcast(base), "cohort_month")
            .select(*COHORT_KEYS, "retained_customers", "retained_revenue",
                    ratio("retained_revenue", "base_revenue", 4)
                    .alias("net_revenue_retention"))
            .orderBy(*COHORT_KEYS))


def retention_by_plan(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Cohort retention within each plan, plan names compared exactly.

    Groups are (plan_type, cohort_month); NULL plans form their own group and
    NULL cohorts are left out.
    """
    active = (cohort_customer_months(customers, revenue, "plan_type")
              .groupBy("plan_type", *COHORT_KEYS)
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = _cohort_sizes(customers, "plan_type")
    on = [active["cohort_month"] == sizes["cohort_month"],
          active["plan_type"].eqNullSafe(sizes["plan_type"])]
    return (active.join(sizes, on)
            .select(active["plan_type"], active["cohort_month"],
                    "months_since_signup", "active_customers",
                    ratio("active_customers", "cohort_size", 4)
                    .alias("retention_rate")))


def early_vs_lifetime_value(customers: DataFrame, revenue: DataFrame,
                            months: int = 2) -> DataFrame:
    """Each paying customer's revenue in ages 0..``months`` against its total.

    Early revenue is 0 when nothing fell in that span and NULL without a
    signup date; rows dated before signup count only in the total.
    """
    early_cell = F.when(F.col("months_since_signup").between(0, months),
                        F.col("monthly_revenue"))
    return (customer_month_revenue(customers, revenue)
            .groupBy("customer_id")
            .agg(F.when(F.max("cohort_month").isNull(), F.lit(None))
                 .otherwise(F.coalesce(F.sum(early_cell), F.lit(0)))
                 .cast(MONEY).alias("early_revenue"),
                 F.sum("monthly_revenue").cast(MONEY).alias("total_revenue")))


# The same metrics as SQL over the stored tables, for cross-checking in DuckDB.
_CM = f"({CUSTOMER_MONTH_REVENUE_SQL})"

COHORT_SIGNUPS_SQL = f"""
SELECT {month('signup_date')} AS cohort_month, count(*) AS customer_signed_up
FROM {CUSTOMERS} GROUP BY 1
"""

COHORT_ACTIVATED_SQL = f"""
SELECT {month('signup_date')} AS cohort_month, count(*) AS activated_customers
FROM {CUSTOMERS} c
WHERE EXISTS (SELECT 1 FROM fact_revenue r WHERE r.customer_id = c.customer_id)
GROUP BY 1
"""

COHORT_ACTIVITY_SQL = f"""
SELECT cohort_month, months_since_signup, count(DISTINCT customer_id) AS active_customers
FROM {_CM} GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
SELECT a.cohort_month, a.months_since_signup, a.active_customers,
       {half_up('a.active_customers', 's.n', 4)} AS retention_rate
FROM ({COHORT_ACTIVITY_SQL}) a
JOIN (SELECT {month('signup_date')} AS cohort_month, count(*) AS n FROM {CUSTOMERS}
      WHERE signup_date IS NOT NULL GROUP BY 1) s ON a.cohort_month = s.cohort_month
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH cells AS (
  SELECT cohort_month, months_since_signup,
         CAST(sum(monthly_revenue) AS DECIMAL(20,2)) AS cohort_revenue
  FROM {_CM} WHERE cohort_month IS NOT NULL GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since_signup, c.cohort_revenue,
       {half_up(cents('c.cohort_revenue'), cents('b.cohort_revenue'), 4, 2, 2)}
         AS revenue_retention_rate
FROM cells c JOIN cells b
  ON b.cohort_month = c.cohort_month AND b.months_since_signup = 0
"""

NET_REVENUE_RETENTION_SQL = f"""
WITH t AS (
  SELECT * FROM {_CM} WHERE cohort_month IS NOT NULL AND months_since_signup >= 0),
base AS (SELECT DISTINCT customer_id FROM t WHERE months_since_signup = 0),
cells AS (
  SELECT cohort_month, months_since_signup, count(*) AS retained_customers,
         CAST(sum(monthly_revenue) AS DECIMAL(20,2)) AS retained_revenue
  FROM t WHERE customer_id IN (SELECT customer_id FROM base) GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since_signup, c.retained_customers, c.retained_revenue,
       {half_up(cents('c.retained_revenue'), cents('b.retained_revenue'), 4, 2, 2)}
         AS net_revenue_retention
FROM cells c JOIN cells b
  ON b.cohort_month = c.cohort_month AND b.months_since_signup = 0
"""

RETENTION_BY_PLAN_SQL = f"""
WITH active AS (
  SELECT c.plan_type, m.cohort_month, m.months_since_signup, count(*) AS active_customers
  FROM {_CM} m JOIN {CUSTOMERS} c ON m.customer_id = c.customer_id
  WHERE m.cohort_month IS NOT NULL GROUP BY ALL),
sizes AS (
  SELECT plan_type, {month('signup_date')} AS cohort_month, count(*) AS n
  FROM {CUSTOMERS} WHERE signup_date IS NOT NULL GROUP BY ALL)
SELECT a.plan_type, a.cohort_month, a.months_since_signup, a.active_customers,
       {half_up('a.active_customers', 's.n', 4)} AS retention_rate
FROM active a JOIN sizes s
  ON a.cohort_month = s.cohort_month AND a.plan_type IS NOT DISTINCT FROM s.plan_type
"""

EARLY_VS_LIFETIME_VALUE_SQL = f"""
SELECT r.customer_id,
       CAST(CASE WHEN c.signup_date IS NULL THEN NULL
            ELSE coalesce(sum(r.amount) FILTER (
                   WHERE {age('r.revenue_date', 'c.signup_date')} BETWEEN 0 AND 2), 0)
            END AS DECIMAL(20,2)) AS early_revenue,
       CAST(sum(r.amount) AS DECIMAL(20,2)) AS total_revenue
FROM {REVENUE} r JOIN {CUSTOMERS} c ON r.customer_id = c.customer_id
GROUP BY r.customer_id, c.signup_date
"""


def cohort_retention_from_timeline(customers: DataFrame, timeline: DataFrame) -> DataFrame:
    """Cohort retention from an already computed customer-month timeline."""
    activity = (timeline.groupBy(*COHORT_KEYS)
                .agg(F.count(F.lit(1)).alias("active_customers")))
    return (activity.join(F.broadcast(_cohort_sizes(customers)), "cohort_month")
            .select(*COHORT_KEYS, "active_customers",
                    ratio("active_customers", "cohort_size", 4).alias("retention_rate")))


def cohort_ltv_curve(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Mean running revenue total per customer by cohort and months since signup.

    The cohort form of the segment LTV curve: only customers with a row at an
    age are averaged there.  NULL cohorts are left out.
    """
    running = (Window.partitionBy("customer_id").orderBy("months_since_signup")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = dated_customer_months(customers, revenue)
    return (timeline.withColumn("running_total", F.sum("monthly_revenue").over(running))
            .groupBy(*COHORT_KEYS)
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("running_total").cast(MONEY).alias("cumulative_revenue"),
                 ratio(F.sum("running_total"), F.count("running_total"), 2).alias("avg_ltv"))
            .orderBy(*COHORT_KEYS))


COHORT_LTV_CURVE_SQL = f"""
WITH t AS (
  SELECT *, sum(monthly_revenue) OVER (PARTITION BY customer_id ORDER BY months_since_signup
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM {_CM} WHERE cohort_month IS NOT NULL AND months_since_signup IS NOT NULL)
SELECT cohort_month, months_since_signup, count(*) AS customers,
       CAST(sum(running) AS DECIMAL(20,2)) AS cumulative_revenue,
       {half_up(f"sum({cents('running')})", 'count(running)', 2, 2)} AS avg_ltv
FROM t GROUP BY 1, 2
"""
