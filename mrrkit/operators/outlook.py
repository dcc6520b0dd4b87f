"""How long customers stay, when they pay back, and what new ones will bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.expressions import MONEY, month_age, month_start, ratio
from mrrkit.functions.frames import attach_row
from mrrkit.functions.sqltext import CUSTOMERS, REVENUE, age, half_up
from mrrkit.operators.grain import dated_customer_months
from mrrkit.sources.tables import distinct_customers


def churn_survival_by_plan(customers: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Churn risk and survival of each plan's customers by months since signup.

    Customers who haven't left by ``as_of`` count as at risk up to their age then, so
    recent signups don't make a plan look better or worse than it is (the product-limit
    estimate).  Signups after ``as_of`` and customers who left before they came are left
    out.  One row for every month up to the plan's longest tenure.

    Customers are reduced to one row per plan and month first; only those rows are
    ranked and multiplied up.
    """
    day = F.lit(as_of).cast("date")
    left = F.col("churn_date") <= day
    tenures = (distinct_customers(customers)
               .where((F.col("signup_date") <= day)
                      & (F.col("churn_date").isNull() | (F.col("churn_date") >= F.col("signup_date"))))
               .groupBy("plan_type", month_age(F.when(left, F.col("churn_date")).otherwise(day)).alias("tenure"))
               .agg(F.count(F.lit(1)).alias("ended"), F.count_if(left).alias("churned")))
    plan = Window.partitionBy("plan_type").orderBy("tenure")
    # Each tenure also stands for the months since the one before, in which nobody ended.
    gap = F.sequence(F.coalesce(F.lag("tenure").over(plan) + 1, F.lit(0)), F.col("tenure"))
    months = tenures.withColumn("gap", gap).withColumn("month", F.explode("gap")).select(
        "plan_type", F.col("month").alias("months_since_signup"),
        F.when(F.col("month") == F.col("tenure"), F.col("ended")).otherwise(0).alias("ended"),
        F.when(F.col("month") == F.col("tenure"), F.col("churned")).otherwise(0).alias("churned"))
    onwards = Window.partitionBy("plan_type").orderBy("months_since_signup")
    rate = F.col("churned") / F.col("at_risk")
    return (months.withColumn("at_risk", F.sum("ended").over(
                onwards.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .select("plan_type", "months_since_signup", "at_risk", "churned", rate.alias("churn_rate"))
            .withColumn("survival_rate", F.product(1 - F.col("churn_rate")).over(
                onwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .orderBy("plan_type", "months_since_signup"))


def acquisition_payback(customers: DataFrame, revenue: DataFrame,
                        before: str = "2025-01-01", months: int = 12) -> DataFrame:
    """Share of each plan's customers who have earned back what it cost to win them.

    Covers customers who signed up before ``before``, so that all their ``months`` are
    known, payers or not.  A customer has paid back once all revenue so far, that from
    before signup included, reaches the acquisition cost; later refunds don't undo it.
    """
    won = (distinct_customers(customers)
           .where(F.col("acquisition_cost").isNotNull() & (F.col("signup_date") < F.lit(before).cast("date"))))
    # Revenue from before signup counts from age 0 on, and there everyone has a row.
    ages = dated_customer_months(won, revenue).select(
        "customer_id", F.greatest("months_since_signup", F.lit(0)).alias("age"), "monthly_revenue").union(
        won.select("customer_id", F.lit(0), F.lit(0))).groupBy("customer_id", "age").agg(F.sum("monthly_revenue").alias("revenue"))
    so_far = (Window.partitionBy("customer_id").orderBy("age")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = ages.where(F.col("age") <= months).withColumn("total", F.sum("revenue").over(so_far))
    paid = (reached.join(won.select("customer_id", "plan_type", "acquisition_cost"), "customer_id")
            .groupBy("customer_id", "plan_type")
            .agg(F.min(F.when(F.col("total") >= F.col("acquisition_cost"), F.col("age"))).alias("paid_at")))
    by_age = paid.groupBy("plan_type", "paid_at").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "months_since_signup", F.explode(F.sequence(F.lit(0), F.lit(months))))
    return (by_age.groupBy("plan_type", "months_since_signup")
            .agg(F.sum("n").alias("customers"),
                 F.coalesce(F.sum(F.when(F.col("paid_at") <= F.col("months_since_signup"), F.col("n"))), F.lit(0))
                 .alias("paid_back"))
            .withColumn("payback_rate", ratio("paid_back", "customers", 4))
            .orderBy("plan_type", "months_since_signup"))


# Customers that a cell needs before its median is trusted.
CELL_CUSTOMERS = 20


def _band(amount: Column) -> Column:
    """Amounts that differ by less than about a third fall together; at most 200 bands."""
    return (F.signum(amount) * F.round(F.log2(1 + F.abs(amount)) * 2)).cast("int")


def early_value_forecast(customers: DataFrame, revenue: DataFrame,
                         last_month: str = "2025-12-01") -> DataFrame:
    """What each customer brought in its first three months, and will in the next nine.

    ``predicted_revenue`` is the median of ``later_revenue`` among customers who began
    alike: in the same band of third-month revenue and of ``early_revenue``; if they
    are fewer than ``CELL_CUSTOMERS``, in the same band of third-month revenue; if that
    never occurred, among all.  The median is the forecast with the least absolute error.
    ``later_revenue`` is NULL until the ninth of those months has passed.  A fifth of the
    customers, picked by a hash of their id, is held out to judge the forecast.

    The medians, a few thousand at most, travel as one row.  ``revenue`` is read twice,
    to learn and to forecast; customer-month sums will do for a large ledger.
    """
    last = F.lit(last_month).cast("date")
    months = F.col("months_since_signup")

    def part(first: int, to: int) -> Column:
        return F.sum(F.when(months.between(first, to), F.col("monthly_revenue")))

    sums = dated_customer_months(customers, revenue).groupBy("customer_id").agg(
        part(0, 2).alias("early"), part(2, 2).alias("third"), part(3, 11).alias("later"))
    cohort = month_start("signup_date")
    begun = (distinct_customers(customers).where(F.add_months(cohort, 2) <= last)
             .join(sums, "customer_id", "left")
             .select("customer_id", F.coalesce("early", F.lit(0)).cast(MONEY).alias("early_revenue"),
                     F.when(F.add_months(cohort, 11) <= last, F.coalesce("later", F.lit(0))).cast(MONEY)
                     .alias("later_revenue"),
                     _band(F.coalesce("third", F.lit(0))).alias("third")))
    begun = begun.withColumn("early", _band(F.col("early_revenue"))).withColumn(
        "held_out", F.col("later_revenue").isNotNull() & (F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0))
    level = F.grouping_id()
    medians = (begun.where(F.col("later_revenue").isNotNull() & ~F.col("held_out"))
               .rollup("third", "early")
               .agg(F.percentile_approx(F.col("later_revenue").cast("double"), F.lit(0.5), F.lit(10_000)).alias("median"),
                    F.count(F.lit(1)).alias("n"), level.alias("level"))
               .where((F.col("level") > 0) | (F.col("n") >= CELL_CUSTOMERS))
               .agg(F.map_from_entries(F.collect_list(F.struct(
                   F.concat_ws(" ", "third", "early"), F.col("median")))).alias("medians")))
    known = F.col("medians")
    forecast = F.coalesce(F.try_element_at(known, F.concat_ws(" ", "third", "early")),
                          F.try_element_at(known, F.col("third").cast("string")),
                          F.try_element_at(known, F.lit("")), F.lit(0.0))
    return attach_row(begun, medians).select(
        "customer_id", "early_revenue", "later_revenue", forecast.alias("predicted_revenue"), "held_out")


# The same as SQL over the stored tables, for cross-checking in DuckDB.
CHURN_SURVIVAL_BY_PLAN_SQL = f"""
WITH tenures AS (
  SELECT plan_type, churn_date <= DATE '2025-12-31' AS has_left,
         {age("CASE WHEN churn_date <= DATE '2025-12-31' THEN churn_date ELSE DATE '2025-12-31' END")} AS tenure
  FROM {CUSTOMERS}
  WHERE signup_date <= DATE '2025-12-31' AND (churn_date IS NULL OR churn_date >= signup_date)),
months AS (SELECT plan_type, unnest(range(max(tenure) + 1)) AS m FROM tenures GROUP BY 1),
risks AS (
  SELECT months.plan_type, m, count(*) FILTER (WHERE tenure >= m) AS at_risk,
         count(*) FILTER (WHERE tenure = m AND has_left) AS churned
  FROM months JOIN tenures t ON t.plan_type IS NOT DISTINCT FROM months.plan_type GROUP BY 1, 2)
SELECT plan_type, CAST(m AS INTEGER) AS months_since_signup, at_risk, churned, churned / at_risk AS churn_rate,
       product(1 - churned / at_risk) OVER (PARTITION BY plan_type ORDER BY m) AS survival_rate
FROM risks
"""

ACQUISITION_PAYBACK_SQL = f"""
WITH won AS (SELECT * FROM {CUSTOMERS} WHERE acquisition_cost IS NOT NULL AND signup_date < DATE '2025-01-01'),
totals AS (
  SELECT w.customer_id, w.plan_type, w.acquisition_cost, m,
         coalesce(sum(r.amount) FILTER (WHERE {age('r.revenue_date', 'w.signup_date')} <= m), 0) AS total
  FROM won w CROSS JOIN range(13) months(m) LEFT JOIN {REVENUE} r ON r.customer_id = w.customer_id GROUP BY ALL),
paid AS (SELECT customer_id, min(m) AS paid_at FROM totals WHERE total >= acquisition_cost GROUP BY 1),
counts AS (
  SELECT plan_type, CAST(m AS INTEGER) AS months_since_signup, count(*) AS customers,
         count(*) FILTER (WHERE paid_at <= m) AS paid_back
  FROM won LEFT JOIN paid USING (customer_id) CROSS JOIN range(13) months(m) GROUP BY 1, 2)
SELECT *, {half_up('paid_back', 'customers', 4)} AS payback_rate FROM counts
"""
