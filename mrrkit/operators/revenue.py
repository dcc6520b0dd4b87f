"""Revenue metrics: MRR, ARPU, per-row means, plans and lifetime value.

No metric filters on ``revenue_type``.  Lifetime value is revenue received so
far, with no forecast, discounting or acquisition cost.  Metrics that take
only the ledger keep rows of unknown customers; those that also join the
customer table drop them.  Joins to customers always happen after the ledger
is reduced to the customer or customer-month grain (see ``grain``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.frames import attach_row
from mrrkit.functions.expressions import MONEY, exact_mean, ratio
from mrrkit.functions.sqltext import CUSTOMERS, REVENUE, cents, half_up, int_mean, money_mean
from mrrkit.operators.grain import (customer_totals, customer_value,
                                    revenue_customer_months)
from mrrkit.sources.tables import distinct_customers

__all__ = ["mrr", "arpu", "avg_revenue_per_record", "avg_active_months",
           "customer_value", "revenue_by_plan", "ltv_by_plan", "mrr_by_plan",
           "mrr_growth", "ltv_to_acquisition_cost_by_plan",
           "top_revenue_customers", "avg_active_months_by_plan"]


def mrr(revenue: DataFrame) -> DataFrame:
    """Total amount per revenue month (NULL month its own row), by month."""
    return (revenue.groupBy("revenue_date")
            .agg(F.sum("amount").cast(MONEY).alias("mrr"))
            .orderBy("revenue_date"))


def arpu(revenue: DataFrame) -> DataFrame:
    """A month's revenue over its distinct paying customer ids, 2 places.

    Computed from the customer-month grain, where each non-NULL id appears
    once per month, so counting ids there is the exact distinct count.
    """
    return (revenue_customer_months(revenue)
            .groupBy("revenue_date")
            .agg(ratio(F.sum("revenue"), F.count("customer_id"), 2).alias("arpu"))
            .orderBy("revenue_date"))


def avg_revenue_per_record(revenue: DataFrame) -> DataFrame:
    """Mean amount per ledger row, 2 places (a per-row mean despite the name)."""
    return revenue.agg(exact_mean("amount", 2).alias("avg_monthly_revenue_per_customer"))


def avg_active_months(revenue: DataFrame) -> DataFrame:
    """Mean distinct revenue months per customer id group, 2 places."""
    return (customer_value(revenue)
            .agg(exact_mean("active_months", 2).alias("avg_active_months")))


def _paying_customers(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Customer totals of ids present in both tables, with customer columns."""
    totals = customer_totals(revenue.where(F.col("customer_id").isNotNull()))
    return totals.join(distinct_customers(customers), "customer_id")


def revenue_by_plan(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Total and mean amount per revenue row for each plan, largest first."""
    return (_paying_customers(customers, revenue)
            .groupBy("plan_type")
            .agg(F.sum("total").cast(MONEY).alias("total_revenue"),
                 ratio(F.sum("total"), F.sum("amount_rows"), 2)
                 .alias("avg_monthly_revenue"))
            .orderBy(F.desc("total_revenue"), "plan_type"))


def ltv_by_plan(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Mean customer lifetime revenue per plan over paying customers."""
    return (_paying_customers(customers, revenue)
            .groupBy("plan_type")
            .agg(exact_mean("total", 2).alias("avg_ltv"))
            .orderBy(F.desc("avg_ltv"), "plan_type"))


def ltv_to_acquisition_cost_by_plan(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per plan: average LTV, average acquisition cost and their ratio.

    The ratio is taken from the two rounded averages, 4 places; NULL when the
    cost is NULL or zero.
    """
    return (_paying_customers(customers, revenue)
            .groupBy("plan_type")
            .agg(exact_mean("total", 2).alias("avg_ltv"),
                 exact_mean("acquisition_cost", 2).alias("avg_acquisition_cost"))
            .withColumn("ltv_to_cac", ratio("avg_ltv", "avg_acquisition_cost", 4)))


def mrr_by_plan(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Monthly revenue split by the customer's plan (known customers only)."""
    cm = revenue_customer_months(revenue.where(F.col("customer_id").isNotNull()))
    plans = distinct_customers(customers).select("customer_id", "plan_type")
    return (cm.join(plans, "customer_id")
            .groupBy("revenue_date", "plan_type")
            .agg(F.sum("revenue").cast(MONEY).alias("mrr"))
            .orderBy("revenue_date", "plan_type"))


def mrr_growth(revenue: DataFrame) -> DataFrame:
    """Month-over-month change of MRR against the calendar month just before.

    ``previous_mrr`` is NULL when the previous calendar month has no row (a
    gap is not skipped over); the growth rate is NULL when it is NULL or 0.
    """
    monthly = mrr(revenue).where(F.col("revenue_date").isNotNull())
    by_month = Window.orderBy("revenue_date")  # one row a month
    adjacent = F.add_months(F.lag("revenue_date").over(by_month), 1) == F.col("revenue_date")
    return (monthly.withColumn("previous_mrr", F.when(adjacent, F.lag("mrr").over(by_month)))
            .select("revenue_date", "mrr", "previous_mrr",
                    ratio(F.col("mrr") - F.col("previous_mrr"), "previous_mrr", 4)
                    .alias("mrr_growth_rate"))
            .orderBy("revenue_date"))


def top_revenue_customers(revenue: DataFrame, k: int = 10) -> DataFrame:
    """Customers whose total reaches the k-th largest total, ties kept.

    ``revenue_rank`` is 1 + the number of customers with a strictly larger
    total.  The k-th largest value comes from a top-k (each task keeps only k
    rows); the result then has at most k distinct totals, so ranking them is
    a window over at most k rows.
    """
    totals = (customer_totals(revenue.where(F.col("customer_id").isNotNull()))
              .where(F.col("total").isNotNull())
              .select("customer_id", "total"))
    threshold = (totals.orderBy(F.desc("total")).limit(k)
                 .agg(F.min("total").alias("threshold")))
    winners = (attach_row(totals, threshold)
               .where(F.col("total") >= F.col("threshold"))
               .select("customer_id", "total"))
    by_value = winners.groupBy("total").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_value.select(
        "total",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("long").alias("revenue_rank"))
    return (winners.join(F.broadcast(ranks), "total")
            .select("customer_id", F.col("total").alias("total_revenue"), "revenue_rank")
            .orderBy("revenue_rank", "customer_id"))


def avg_active_months_by_plan(customers: DataFrame, revenue: DataFrame) -> DataFrame:
    """Mean distinct revenue months per paying customer, per plan, 2 places."""
    months = (customer_value(revenue.where(F.col("customer_id").isNotNull()))
              .select("customer_id", "active_months"))
    plans = distinct_customers(customers).select("customer_id", "plan_type")
    return (months.join(plans, "customer_id")
            .groupBy("plan_type")
            .agg(F.count(F.lit(1)).alias("customers"),
                 exact_mean("active_months", 2).alias("avg_active_months"))
            .orderBy(F.desc("avg_active_months"), "plan_type"))


# The same metrics as SQL over the stored tables, for cross-checking in DuckDB.
_TOTALS = f"(SELECT customer_id, sum(amount) AS total FROM {REVENUE} GROUP BY customer_id)"

MRR_SQL = f"""
SELECT revenue_date, CAST(sum(amount) AS DECIMAL(20,2)) AS mrr FROM {REVENUE} GROUP BY 1
"""

ARPU_SQL = f"""
SELECT revenue_date,
       {half_up(f"sum({cents('amount')})", 'count(DISTINCT customer_id)', 2, 2)} AS arpu
FROM {REVENUE} GROUP BY 1
"""

AVG_REVENUE_PER_RECORD_SQL = f"""
SELECT {money_mean('amount')} AS avg_monthly_revenue_per_customer FROM fact_revenue
"""

AVG_ACTIVE_MONTHS_SQL = f"""
SELECT {int_mean('m')} AS avg_active_months
FROM (SELECT customer_id, count(DISTINCT revenue_date) AS m FROM {REVENUE} GROUP BY 1)
"""

AVG_ACTIVE_MONTHS_BY_PLAN_SQL = f"""
SELECT c.plan_type, count(*) AS customers, {int_mean('x.m')} AS avg_active_months
FROM (SELECT customer_id, count(DISTINCT revenue_date) AS m FROM {REVENUE}
      WHERE customer_id IS NOT NULL GROUP BY 1) x
JOIN {CUSTOMERS} c ON x.customer_id = c.customer_id
GROUP BY c.plan_type
"""

REVENUE_BY_PLAN_SQL = f"""
SELECT c.plan_type, CAST(sum(r.amount) AS DECIMAL(20,2)) AS total_revenue,
       {money_mean('r.amount')} AS avg_monthly_revenue
FROM {REVENUE} r JOIN {CUSTOMERS} c ON r.customer_id = c.customer_id
GROUP BY c.plan_type
"""

LTV_BY_PLAN_SQL = f"""
SELECT c.plan_type, {money_mean('t.total')} AS avg_ltv
FROM {_TOTALS} t JOIN {CUSTOMERS} c ON t.customer_id = c.customer_id
GROUP BY c.plan_type
"""

LTV_TO_ACQUISITION_COST_BY_PLAN_SQL = f"""
SELECT plan_type, avg_ltv, avg_acquisition_cost,
       {half_up(cents('avg_ltv'), cents('avg_acquisition_cost'), 4, 2, 2)} AS ltv_to_cac
FROM (SELECT c.plan_type, {money_mean('t.total')} AS avg_ltv,
             {money_mean('c.acquisition_cost')} AS avg_acquisition_cost
      FROM {_TOTALS} t JOIN {CUSTOMERS} c ON t.customer_id = c.customer_id
      GROUP BY c.plan_type)
"""

MRR_BY_PLAN_SQL = f"""
SELECT r.revenue_date, c.plan_type, CAST(sum(r.amount) AS DECIMAL(20,2)) AS mrr
FROM {REVENUE} r JOIN {CUSTOMERS} c ON r.customer_id = c.customer_id
GROUP BY ALL
"""

MRR_GROWTH_SQL = f"""
WITH m AS ({MRR_SQL})
SELECT m.revenue_date, m.mrr, p.mrr AS previous_mrr,
       {half_up(cents('m.mrr - p.mrr'), cents('p.mrr'), 4, 2, 2)} AS mrr_growth_rate
FROM m LEFT JOIN m p ON p.revenue_date = CAST(m.revenue_date - INTERVAL 1 MONTH AS DATE)
WHERE m.revenue_date IS NOT NULL
"""

TOP_REVENUE_CUSTOMERS_SQL = f"""
WITH t AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total
           FROM {REVENUE} WHERE customer_id IS NOT NULL GROUP BY 1
           HAVING sum(amount) IS NOT NULL)
SELECT customer_id, total AS total_revenue,
       rank() OVER (ORDER BY total DESC) AS revenue_rank
FROM t
WHERE total >= (SELECT min(total) FROM (SELECT total FROM t ORDER BY total DESC LIMIT 10))
"""


def late_revenue_restatement(revenue: DataFrame, added: DataFrame) -> DataFrame:
    """Months whose MRR changes when ``added`` rows join the ledger.

    Only months with added rows can change, so the ledger is reduced once to
    monthly totals and joined with the (much smaller) totals of the added rows;
    a month missing on one side counts as NULL there.
    """
    old = revenue.groupBy("revenue_date").agg(F.sum("amount").cast(MONEY).alias("old_mrr"))
    delta = (added.groupBy("revenue_date")
             .agg(F.sum("amount").alias("added"), F.count(F.lit(1)).alias("new_rows")))
    joined = delta.join(old, delta["revenue_date"].eqNullSafe(old["revenue_date"]), "left")
    new_mrr = (F.when(F.col("old_mrr").isNull() & F.col("added").isNull(), F.lit(None))
               .otherwise(F.coalesce("old_mrr", F.lit(0)) + F.coalesce("added", F.lit(0))))
    return (joined.select(delta["revenue_date"], "old_mrr",
                          new_mrr.cast(MONEY).alias("new_mrr"), "new_rows")
            .where(~F.col("old_mrr").eqNullSafe(F.col("new_mrr")))
            .orderBy("revenue_date"))


def mrr_movements(revenue: DataFrame) -> DataFrame:
    """The MRR bridge: how each month's recurring revenue moved from the last.

    Per known customer and month, revenue is the sum of its amounts (NULL
    amounts count as 0).  Comparing each customer with the calendar month
    before: ``new_mrr`` from customers in their first month, ``reactivation_mrr``
    from customers back after a gap, ``expansion_mrr`` / ``contraction_mrr``
    from increases / decreases of paying customers, and ``churned_mrr`` from
    customers who paid last month but not this one (months after the ledger's
    last month are not reported).  Law: ``mrr - previous_mrr = new +
    reactivation + expansion - contraction - churned``.

    One window over each customer's months (hash-partitioned by customer; a
    group holds at most one row per calendar month, so even the hot account's
    group is small) gives the month before and after each paid month.  Each
    row then stands for itself and, when the next calendar month is unpaid
    and within the ledger, for that month's churn; both are emitted by one
    ``inline`` without a join.
    """
    cm = (revenue.where(F.col("customer_id").isNotNull() & F.col("revenue_date").isNotNull())
          .groupBy("customer_id", "revenue_date")
          .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("cur")))
    last_month = cm.agg(F.max("revenue_date").alias("last_month"))
    timeline = Window.partitionBy("customer_id").orderBy("revenue_date")
    month = F.col("revenue_date")
    following = F.add_months(month, 1)
    prior = F.lag(month).over(timeline)
    prior_cur = F.lag("cur").over(timeline)
    steps = (attach_row(cm, last_month)
             .select(month, "cur", "last_month",
                     prior.isNull().alias("first"),
                     F.when(prior == F.add_months(month, -1), prior_cur).alias("prev"),
                     F.lead(month).over(timeline).alias("next_paid")))
    paid = F.struct(month.alias("m"), F.col("cur").alias("cur"), F.col("prev").alias("prev"),
                    F.col("first").alias("first"))
    churn = F.when((F.col("next_paid").isNull() | (F.col("next_paid") > following))
                   & (following <= F.col("last_month")),
                   F.struct(following.alias("m"), F.lit(None).cast("decimal(20,2)").alias("cur"),
                            F.col("cur").alias("prev"), F.lit(False).alias("first")))
    pairs = (steps.select(F.inline(F.filter(F.array(paid, churn), lambda x: x.isNotNull())))
             .withColumnRenamed("m", "revenue_date"))
    cur, prev, first = F.col("cur"), F.col("prev"), F.col("first")
    both = cur.isNotNull() & prev.isNotNull()

    def total(cond, value):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(MONEY)

    return (pairs.groupBy("revenue_date")
            .agg(total(cur.isNotNull(), cur).alias("mrr"),
                 total(prev.isNotNull(), prev).alias("previous_mrr"),
                 total(first, cur).alias("new_mrr"),
                 total(prev.isNull() & ~first & cur.isNotNull(), cur).alias("reactivation_mrr"),
                 total(both & (cur > prev), cur - prev).alias("expansion_mrr"),
                 total(both & (cur < prev), prev - cur).alias("contraction_mrr"),
                 total(cur.isNull(), prev).alias("churned_mrr"))
            .orderBy("revenue_date"))


def revenue_type_mix(revenue: DataFrame) -> DataFrame:
    """Revenue and rows per month and revenue type, types trimmed and lower-cased
    so that spelling variants of one type fall together (NULL stays NULL)."""
    kind = F.lower(F.trim(F.col("revenue_type")))
    return (revenue.groupBy("revenue_date", kind.alias("revenue_type"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount").cast(MONEY).alias("revenue"))
            .orderBy("revenue_date", "revenue_type"))


MRR_MOVEMENTS_SQL = f"""
WITH cm AS (SELECT customer_id, revenue_date, coalesce(sum(amount), 0) AS cur
            FROM {REVENUE} WHERE customer_id IS NOT NULL AND revenue_date IS NOT NULL
            GROUP BY 1, 2),
first AS (SELECT customer_id, min(revenue_date) AS first_month FROM cm GROUP BY 1),
pairs AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
         coalesce(a.revenue_date, CAST(b.revenue_date + INTERVAL 1 MONTH AS DATE)) AS m,
         a.cur, b.cur AS prev
  FROM cm a FULL OUTER JOIN cm b
    ON a.customer_id = b.customer_id
   AND a.revenue_date = CAST(b.revenue_date + INTERVAL 1 MONTH AS DATE))
SELECT m AS revenue_date,
       CAST(coalesce(sum(cur), 0) AS DECIMAL(20,2)) AS mrr,
       CAST(coalesce(sum(prev), 0) AS DECIMAL(20,2)) AS previous_mrr,
       CAST(coalesce(sum(cur) FILTER (WHERE m = f.first_month), 0) AS DECIMAL(20,2)) AS new_mrr,
       CAST(coalesce(sum(cur) FILTER (WHERE prev IS NULL AND m > f.first_month), 0)
            AS DECIMAL(20,2)) AS reactivation_mrr,
       CAST(coalesce(sum(cur - prev) FILTER (WHERE cur > prev), 0) AS DECIMAL(20,2))
         AS expansion_mrr,
       CAST(coalesce(sum(prev - cur) FILTER (WHERE cur < prev), 0) AS DECIMAL(20,2))
         AS contraction_mrr,
       CAST(coalesce(sum(prev) FILTER (WHERE cur IS NULL), 0) AS DECIMAL(20,2)) AS churned_mrr
FROM pairs p JOIN first f USING (customer_id)
WHERE m <= (SELECT max(revenue_date) FROM cm)
GROUP BY m
"""

REVENUE_TYPE_MIX_SQL = f"""
SELECT revenue_date, lower(trim(revenue_type)) AS revenue_type, count(*) AS rows,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM {REVENUE} GROUP BY 1, 2
"""
